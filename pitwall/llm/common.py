"""Helpers that several corpus operators share."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Share of labelled rows held out: those whose crc32(id as text) is divisible by this.
FOLDS = 5


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened by underscores until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def held_out(id_col: Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(id_col.cast("string").cast("binary")) % FOLDS == 0


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, so lost executors cost no recomputation.

    The folder is the session's ``spark.checkpoint.dir``. A session on one
    machine may leave it unset; a temporary folder serves then.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        one_machine = context.master == "local" or context.master.startswith("local[")
        try:
            folder = shared_dir(df.sparkSession)
        except RuntimeError:
            if not one_machine:
                raise
            folder = tempfile.mkdtemp(prefix="pitwall-")
        context.setCheckpointDir(folder)
    return df.checkpoint()


def if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, which are counted; else as it is."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, limit: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, label)`` of at most ``limit`` labelled documents outside the held-out fifth.

    They are chosen by a hash of their ids, so the sample is the same on every
    run; its bound is what allows broadcasting the chosen ids.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .where(F.col("label").isNotNull() & ~held_out(F.col("id")))
              .orderBy(F.xxhash64("id"), "id", "label").limit(limit))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return cut_lineage(texts.join(F.broadcast(chosen), "id"))
