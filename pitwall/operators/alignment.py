"""Laps compared by their speed traces, with shifted braking points aligned."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.telemetry import PAIR, speed_traces

POINTS, BAND = 500, 25
AT_ONCE = 64  # pairs aligned together


def aligned_cost(ref: np.ndarray, comp: np.ndarray, band: int = BAND) -> np.ndarray:
    """Least sum of speed differences over all alignments of each pair of traces.

    ``ref`` and ``comp`` have a trace per row. An alignment steps through both
    traces from start to end, never more than ``band`` places apart. All pairs
    are solved together, diagonal by diagonal: the cells of one depend on the
    two before it only.
    """
    n = ref.shape[1]
    one, two = (np.full((len(ref), n + 1), np.inf) for _ in range(2))  # the last two diagonals; column i + 1 is place i of ref
    one[:, 1] = np.abs(ref[:, 0] - comp[:, 0])
    for diagonal in range(1, 2 * n - 1):
        low = max(0, diagonal - n + 1, -((band - diagonal) // 2))
        high = min(n - 1, diagonal, (diagonal + band) // 2)
        places = np.arange(low, high + 1)
        now = np.full_like(one, np.inf)
        before = np.minimum(np.minimum(one[:, low:high + 1], one[:, low + 1:high + 2]), two[:, low:high + 1])
        now[:, low + 1:high + 2] = np.abs(ref[:, places] - comp[:, diagonal - places]) + before
        one, two = now, one
    return one[:, n]


def _gaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), AT_ONCE):
            part = batch.iloc[at:at + AT_ONCE]
            ref, comp = (np.stack(part[c].to_list()) for c in ("ref_trace", "comp_trace"))
            yield pd.DataFrame({"session_id": part["session_id"], "comp_driver": part["comp_driver"],
                                "ref_driver": part["ref_driver"], "plain_gap": np.abs(ref - comp).mean(axis=1),
                                "aligned_gap": aligned_cost(ref, comp) / ref.shape[1]})


def aligned_speed_gap(distance: DataFrame, pairs: DataFrame) -> DataFrame:
    """Mean speed difference of every pair of laps, as driven and after alignment.

    Each lap's speed is read at even shares of its length, so laps of unequal
    measured length compare.
    """
    traces = speed_traces(distance, POINTS)
    for side in ("ref", "comp"):
        pairs = pairs.join(traces.select("session_id", F.col("driver").alias(f"{side}_driver"),
                                         F.col("lap_number").alias(f"{side}_lap"), F.col("trace").alias(f"{side}_trace")),
                           ["session_id", f"{side}_driver", f"{side}_lap"])
    return pairs.select(*PAIR, "ref_driver", "ref_trace", "comp_trace").mapInPandas(
        _gaps, "session_id long, comp_driver string, ref_driver string, plain_gap double, aligned_gap double")
