"""Sinks: landing raw tables, refreshing one season, exporting marts.

Writes go to folders the caller names. Per-season tables are partitioned by
series and season, so a refresh rewrites only the partitions of the season
it reloads and partition pruning serves season filters.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from pitwall import schemas

# Marks the one row of a refreshed partition that has no rows of its own.
FILLER = "_no_rows"

REPORT = StructType([StructField("table_name", StringType(), False),
                     StructField("row_count", LongType(), False)])


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  dynamic: bool = False) -> int:
    """Write ``df`` as Parquet, replacing the table, and return its row count.

    The count is observed during the write itself, so the data is not read
    twice. With ``dynamic`` only the partitions present in ``df`` are
    replaced and all others are left as they are.
    """
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def partitioning(name: str) -> list[str]:
    """Partition columns of a raw table: per-season tables by series and season."""
    return ["series", "season"] if name in schemas.PER_SEASON else ["series"]


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema("_any string").parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def land_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, by_season: bool = True) -> DataFrame:
    """Write every table under ``root`` and report the row counts of those with rows.

    Each table replaces its earlier contents, also when it is now empty. An
    empty table without earlier contents is not written. Without ``by_season``
    all tables are partitioned by series alone.
    """
    counts = [(name, write_counted(df, f"{root}/{name}", partitioning(name) if by_season else ["series"]))
              for name, df in tables.items() if not df.isEmpty() or _exists(spark, f"{root}/{name}")]
    return spark.createDataFrame([c for c in counts if c[1]], REPORT)


def read_landed(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Read a landed table back with its declared schema and column order."""
    stored = StructType([*schema.fields, StructField(FILLER, BooleanType())])
    return (spark.read.schema(stored).parquet(f"{root}/{name}")
            .filter(F.col(FILLER).isNull()).select(*schema.fieldNames()))


def replace_partitions(df: DataFrame, path: str, covered: DataFrame) -> None:
    """Replace the partitions of ``path`` listed in ``covered``, and no others.

    ``covered`` holds the partition columns. A dynamic overwrite leaves a
    partition as it is when no row goes there, so each covered partition also
    gets a filler row, which :func:`read_landed` leaves out.
    """
    fillers = covered.distinct().withColumn(FILLER, F.lit(True))
    write_counted(df.unionByName(fillers, allowMissingColumns=True), path, covered.columns,
                  dynamic=True)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each table to ``root/<name>`` (replacing earlier exports) and read it back."""
    out = {}
    for name, df in tables.items():
        write_counted(df, f"{root}/{name}")
        out[name] = read_landed(spark, root, name, df.schema)
    return out


def save_season_dataset(df: DataFrame, folder: str) -> None:
    """Save the season dataset as Parquet and as CSV with a header."""
    df.write.mode("overwrite").parquet(f"{folder}/parquet")
    df.write.mode("overwrite").option("header", True).csv(f"{folder}/csv")


def load_season_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Load the season dataset: Parquet when present, otherwise the CSV copy.

    Both are read with the declared schema, so integers held as floats in the
    CSV come back as doubles rather than failing a strict integer cast.
    """
    schema = schemas.SEASON_DATASET
    try:
        return read_landed(spark, folder, "parquet", schema)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    return (spark.read.schema(schema).option("header", True).csv(f"{folder}/csv")
            .select(*schema.fieldNames()))
