"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A pattern for the table's path alone, for streams: they read a folder of files, and one file only by a pattern."""
    return f"{root.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table from the folder ``root``, read with its declared schema."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(table_path(root, name))


def load_status_groups(spark: SparkSession, path: str) -> DataFrame:
    """The status -> group lookup from a two-column CSV with a header.

    Read with a declared schema; text is kept exactly (no trimming), since
    'engine ' and 'Engine' are different statuses.
    """
    return (spark.read.schema(schemas.STATUS_GROUPS).option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
