"""License texts found by diagonal voting.

Hashes of all rolling word runs of the documents are joined with the positions
of the same runs in license templates. Matches of a copied passage lie on one
diagonal (position in the document minus position in the template), or on
neighbouring ones where words were inserted or left out. Votes are counted per
diagonal and neighbours are merged. A span is confirmed by comparing it with the
template in order: the runs found one after the other in both, with at most a
few words put in or left out between two of them, must cover enough of it.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType
from pyspark.sql.window import Window

from pitwall.llm.words import ALPHANUMERIC, grams, read_words, text_slices

#: Phrases that name a license; each occurrence counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Passages of well-known licenses, by label.
TEMPLATES = {
    "mit-text": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software.""",
    "apache-notice": """
        you may not use this file except in compliance with the License. You may obtain a copy of the License
        at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES
        OR CONDITIONS OF ANY KIND, either express or implied.""",
    "gpl-notice": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version. This program is distributed in the hope that it will be useful,
        but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
        PARTICULAR PURPOSE.""",
    "bsd-text": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
    "mpl-notice": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "isc-text": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "zlib-text": """
        This software is provided 'as-is', without any express or implied warranty. In no event will the authors
        be held liable for any damages arising from the use of this software. Permission is granted to anyone to
        use this software for any purpose, including commercial applications, and to alter it and redistribute it
        freely, subject to the following restrictions""",
    "boost-text": """
        Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
        software and accompanying documentation covered by this license (the "Software") to use, reproduce,
        display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software,
        and to permit third-parties to whom the Software is furnished to do so""",
    "unlicense-text": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}
#: Words in a run: short ones find phrases, long ones passages.
SHORT, LONG = 2, 5
#: Diagonals of a passage this close together are one span.
SLACK = 6
#: Share of a passage's runs that must be found in order.
COVERED = 0.4
#: Matched runs of a template are marked as bits of this many integers.
MARKS = 1 + max(len(text.split()) for text in TEMPLATES.values()) // 64

_RUNS = "row long, id long, n_words long, runs array<long>"


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    return grams(hashes, size).view(np.int64)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run hashes of every document: the short and the long run of each word by turns, 0 for none.

    Two zeros at the end stand for the document itself, so one without any
    match stays in the join.
    """
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        for low, high in text_slices(batch.column(1)):
            part = batch.slice(low, high - low)
            words = read_words(part.column(1), ALPHANUMERIC, fold=True)
            n = np.diff(words.first)
            ends = np.cumsum(2 * n + 2)
            runs = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)
            owner = np.repeat(np.arange(len(n)), n)
            for turn, size in enumerate((SHORT, LONG)):
                found = _runs(words.hashes, size)
                begin = np.flatnonzero(owner[:len(found)] == owner[size - 1:]) if len(found) else np.empty(0, np.int64)
                runs[2 * (begin + owner[begin]) + turn] = found[begin]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(n))), part.column(0), pa.array(n),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(runs))],
                names=["row", "id", "n_words", "runs"])
            row += len(n)


def template_positions(spark: SparkSession) -> DataFrame:
    """``(run, template, is_phrase, place, size)`` of every run of every phrase and template."""
    rows = [(0, None, None, 0, 1)]
    for texts, size in (((p, p) for p in PHRASES), SHORT), (TEMPLATES.items(), LONG):
        for label, text in texts:
            runs = _runs(read_words(pa.array([text]), ALPHANUMERIC, fold=True).hashes, size)
            rows += [(int(run), label, size == SHORT, place, len(runs)) for place, run in enumerate(runs)]
    return spark.createDataFrame(rows, "run long, template string, is_phrase boolean, place int, size int")


def runs_in_order(diagonals: np.ndarray, marks: np.ndarray) -> int:
    """Most runs of a template that a span holds in the template's order.

    ``diagonals`` ascend; bit ``p`` of a diagonal's ``marks`` tells whether the
    template's run ``p`` was found there. From one run to the next, both the
    place in the template and the one in the document grow, and the diagonal
    changes by at most ``SLACK``.
    """
    none = len(diagonals)
    near = {}
    for step in range(-SLACK, SLACK + 1):
        at = np.minimum(np.searchsorted(diagonals, diagonals + step), none - 1)
        near[step] = np.where(diagonals[at] == diagonals + step, at, none)
    # Longest chain that ends on each diagonal, after each of the last places; the extra entry stays 0.
    longest = deque([np.zeros(none + 1, np.int32)] * (SLACK + 1), maxlen=SLACK + 1)
    for place in range(64 * marks.shape[1]):
        found = np.flatnonzero((marks[:, place // 64] >> (place % 64)) & 1)
        now = longest[-1].copy()
        if len(found):
            before = [longest[-1 - max(0, step)][near[step][found]] for step in near]
            now[found] = np.maximum(now[found], 1 + np.max(before, axis=0))
        longest.append(now)
    return int(longest[-1].max())


@F.pandas_udf(IntegerType())
def _in_order(diagonals: pd.Series, marks: pd.Series) -> pd.Series:
    return pd.Series([runs_in_order(np.asarray(d), np.asarray(m).reshape(len(d), -1)) if len(d) else 0
                      for d, m in zip(diagonals, marks, strict=True)], dtype="int32")


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Confirmed spans, and one row without a template for every document.

    Columns: ``row`` (unique per input row), the id, ``n_words``, ``template``,
    ``is_phrase``, ``first_word``, ``last_word`` (of the span's first and last
    matched run) and ``coverage`` (share of the template's runs found in order).
    A run of the template counts once however often it is repeated in the span.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))
    # The templates are fixed and hold a few hundred runs, so broadcasting them is safe at any scale.
    positions = F.broadcast(template_positions(docs.sparkSession))
    runs = texts.mapInArrow(_read, _RUNS).select("row", "id", "n_words", F.posexplode("runs").alias("at", "run"))
    own = F.col("at") == 2 * F.col("n_words")
    word = F.floor(F.col("at") / 2)
    votes = (runs.where((F.col("run") != 0) | own).join(positions, "run")
             .groupBy("row", "id", "n_words", "template", "is_phrase", "size", (word - F.col("place")).alias("diagonal"))
             .agg(*[F.bit_or(F.expr(f"if(place div 64 = {k}, shiftleft(1L, place % 64), 0L)")).alias(f"marks_{k}")
                    for k in range(MARKS)], F.min(word).alias("first_word"), F.max(word).alias("last_word")))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(along)
    apart = F.when(F.col("is_phrase") | (gap > SLACK) | gap.isNull(), 1).otherwise(0)
    marks = [f"marks_{k}" for k in range(MARKS)]
    matched = reduce(lambda a, b: a + b, [F.bit_count(F.bit_or(m)) for m in marks])
    least = F.when(F.col("is_phrase"), 1.0).otherwise(COVERED)
    line = F.when(~F.col("is_phrase"), F.struct("diagonal", F.array(*marks).alias("marks")))
    spans = (votes.withColumn("apart", apart).withColumn("span", F.sum("apart").over(along))
             .groupBy("row", "id", "n_words", "template", "is_phrase", "size", "span")
             .agg(F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"),
                  matched.alias("matched"), F.sort_array(F.collect_list(line)).alias("lines"))
             .where(F.col("template").isNull() | (F.col("matched") / F.col("size") >= least)))
    in_order = _in_order(F.col("lines.diagonal"), F.flatten("lines.marks"))
    coverage = F.when(F.col("is_phrase"), F.lit(1.0)).otherwise(in_order / F.col("size"))
    return (spans.withColumn("coverage", coverage)
            .where(F.col("template").isNull() | (F.col("coverage") >= least))
            .select("row", F.col("id").alias(id_col), "n_words", "template", "is_phrase", "first_word", "last_word",
                    "coverage"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its license phrases and passages.

    ``n_base`` counts the places of all phrases, ``first_word`` and
    ``last_word`` are the smallest and largest of them (null without any),
    ``base_labels`` names the phrases' licenses, ``labels`` those and the
    passages', and ``score`` is the best coverage of any. A null text is empty.
    """
    spans = license_spans(docs, id_col, text_col)
    names = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    phrase = F.when(F.col("is_phrase"), F.col("first_word"))
    label = F.when(F.col("is_phrase"), names[F.col("template")]).otherwise(F.col("template"))

    def joined(column):
        return F.array_join(F.array_sort(F.collect_set(column)), ",")

    return (spans.groupBy("row", id_col, "n_words").agg(
        F.count(phrase).alias("n_base"), F.min(phrase).alias("first_word"), F.max(phrase).alias("last_word"),
        joined(F.when(F.col("is_phrase"), label)).alias("base_labels"), joined(label).alias("labels"),
        F.coalesce(F.max(F.when(F.col("template").isNotNull(), F.col("coverage"))), F.lit(0.0)).alias("score"))
        .drop("row"))
