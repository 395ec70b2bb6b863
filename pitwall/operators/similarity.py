"""Similar laps across all sessions, found by an index of cells instead of comparing every pair.

Sampled laps serve as pivots. Every lap lies in the cell of its nearest pivot
and is compared with all laps in the cells of its few nearest pivots. Cells
hold about the same number of laps however many there are; larger ones, such
as those of one busy session, are split into blocks that are compared apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.laps import LAP_KEY
from pitwall.session import stored

POINTS = 100
CELL_LAPS, PROBES = 1000, 10
#: At most this many pivots are sent to all tasks (3 MB); with more laps than they can part, cells grow.
MAX_PIVOTS = 4096
#: Laps held, and laps looked up, in one block of a cell.
BLOCK = 4000
AT_ONCE = 1 << 22  # speeds compared together

NEAR_KEY = [f"near_{c}" for c in LAP_KEY]
_FOUND = ("session_id long, driver string, lap_number long, "
          "near_session_id long, near_driver string, near_lap_number long, gap double")


def _gaps(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Root mean squared difference of every trace of ``one`` to every trace of ``other``."""
    out = np.empty((len(one), len(other)))
    rows = max(1, AT_ONCE // max(other.size, 1))
    for low in range(0, len(one), rows):
        apart = one[low:low + rows, None] - other[None]
        out[low:low + rows] = np.sqrt(np.einsum("abk,abk->ab", apart, apart) / other.shape[1])
    return out


def _nearest_in_block(n: int):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        held = block[block["held"]].sort_values(LAP_KEY)
        asked = block[~block["held"]]
        if held.empty or asked.empty:
            return pd.DataFrame(columns=[*LAP_KEY, *NEAR_KEY, "gap"])
        gaps = _gaps(np.stack(asked["trace"].to_list()), np.stack(held["trace"].to_list()))
        gaps[asked["session_id"].to_numpy()[:, None] == held["session_id"].to_numpy()] = np.inf
        best = np.argsort(gaps, axis=1, kind="stable")[:, :n]
        row = np.repeat(np.arange(len(asked)), best.shape[1])
        found = pd.concat([asked[LAP_KEY].iloc[row].reset_index(drop=True),
                           held[LAP_KEY].iloc[best.ravel()].reset_index(drop=True).set_axis(NEAR_KEY, axis=1)], axis=1)
        found["gap"] = gaps[row, best.ravel()]
        return found[np.isfinite(found["gap"])]
    return compare


def similar_laps(traces: DataFrame, n: int = 5, cell_laps: int = CELL_LAPS, probes: int = PROBES) -> DataFrame:
    """The ``n`` laps of other sessions with the least speed gap to every lap, ranked from 1.

    ``traces`` has a row per lap with its speeds at even shares of its length.
    Gaps are exact, in km/h. A wanted lap is missed if it lies outside the
    ``probes`` cells searched, which is rare; with up to ``probes`` times
    ``cell_laps`` laps every pair of sessions is searched in full. Laps with a
    missing speed have no gap and are left out.
    """
    speeds = F.col("trace").cast("array<double>")
    whole = ~F.exists(speeds, lambda v: v.isNull() | F.isnan(v))
    traces = stored(traces.select(*LAP_KEY, speeds.alias("trace")).where(whole))
    wanted = min(MAX_PIVOTS, -(-traces.count() // cell_laps))
    # Distinct traces, so that copies of a lap do not take several pivots.
    sample = traces.select("trace").distinct().orderBy(F.xxhash64("trace"), "trace").limit(max(wanted, 1)).toPandas()
    pivots = traces.sparkSession.sparkContext.broadcast(
        np.stack(sample["trace"].to_list()) if len(sample) else np.empty((0, 0)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                gaps = _gaps(np.stack(batch["trace"].to_list()), pivots.value)
                yield batch.assign(cells=list(np.argsort(gaps, axis=1, kind="stable")[:, :probes]))

    placed = stored(traces.mapInPandas(
        place, "session_id long, driver string, lap_number long, trace array<double>, cells array<int>"))
    held = placed.select(*LAP_KEY, "trace", F.lit(True).alias("held"), F.get("cells", F.lit(0)).alias("cell"))
    asked = placed.select(*LAP_KEY, "trace", F.lit(False).alias("held"), F.explode("cells").alias("cell"))
    both = held.union(asked)
    # A row per cell, and there are at most MAX_PIVOTS.
    blocks = both.groupBy("cell").agg(F.ceil(F.count_if("held") / BLOCK).alias("held_blocks"),
                                      F.ceil(F.count_if(~F.col("held")) / BLOCK).alias("asked_blocks"))
    own = F.xxhash64(*LAP_KEY)

    def block(mine: bool, count: str):
        every = F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1)
        return F.when(F.col("held") == mine, F.array(F.pmod(own, F.col(count)))).otherwise(every)

    dealt = (both.join(F.broadcast(blocks), "cell").where("held_blocks > 0")
             .withColumn("held_block", F.explode(block(True, "held_blocks")))
             .withColumn("asked_block", F.explode(block(False, "asked_blocks"))))
    found = (dealt.groupBy("cell", "held_block", "asked_block")
             .applyInPandas(_nearest_in_block(n), _FOUND))
    by_gap = Window.partitionBy(*LAP_KEY).orderBy("gap", *NEAR_KEY)
    return (found.withColumn("rank", F.row_number().over(by_gap).cast("bigint")).where(F.col("rank") <= n)
            .select(*LAP_KEY, "rank", *NEAR_KEY, "gap"))
