"""Streaming ingest ends with the batch result whatever order pages arrive in."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall.plans import jobs
from pitwall.sources.feed import invalid_pages
from pitwall.sources.flatten import flatten_results
from tests.helpers import write_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("files", [1, 3])
def test_pages_of_one_file_or_a_folder_are_ingested(spark, files):
    # Pages of three seasons with one car each, made up for the test.
    body = ('{{"MRData": {{"RaceTable": {{"Races": [{{"season": "{0}", "round": "1", "Results": '
            '[{{"number": "7", "position": "1", "Driver": {{"driverId": "d{0}"}}}}]}}]}}}}}}')
    rows = [(n, 1, "gp1", "results", 2000 + n, 0, body.format(2000 + n)) for n in range(3)]
    pages = spark.createDataFrame(rows, "page_id long, batch_id long, series string, collection string, season long, "
                                        "page_offset long, body string")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_table(pages, root, "feed_pages", files)
    found = jobs.page_stream_ingest(spark, root)
    assert _rows(found.select("season", "driver_id")) == [(2000, "d2000"), (2001, "d2001"), (2002, "d2002")]


def _empty_run(pages, season):
    """The pages of ``season`` as a later run would land them without any race (made up for the test)."""
    body = '{"MRData": {"RaceTable": {"Races": []}}}'
    return (pages.filter(F.col("season") == season).withColumn("batch_id", F.col("batch_id") + 100)
            .withColumn("page_id", F.col("page_id") + 1_000_000).withColumn("body", F.lit(body)))
