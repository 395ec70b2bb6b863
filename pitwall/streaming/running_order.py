"""Live running order of races, kept while laps arrive late and out of order.

The laps of a session are the state of its key. Each micro-batch adds the laps
it brings and gives the session's whole order anew, so neither their order nor
their grouping matters, and a lap delivered twice is one lap. The order goes to
a folder named by its micro-batch: one replayed after a stop replaces its own
folder, and the stream's checkpoint holds the laps read so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitwall import schemas
from pitwall.operators.laps import RACE_TYPES, sessions_of_type

ORDER = ("session_id long, driver string, running_position long, laps_done long, last_end_ms long, "
         "laps_down long, gap_ms long")
_STATE = "closed boolean, drivers array<string>, laps array<long>, starts array<long>, times array<long>"


def running_order(laps: dict[tuple[str, int], tuple[int, int | None]]) -> list[tuple]:
    """Order of one session from its laps: ``(driver, lap)`` to start and time.

    A lap ends when the driver's next one starts, else after its own time.
    Returns driver, position, laps done, end of the last lap, laps down and gap
    to the leader after equally many laps (None if the leader has none such).
    """
    ends: dict[str, dict[int, int]] = {}
    for (driver, lap), (start, time) in laps.items():
        following = laps.get((driver, lap + 1))
        end = following[0] if following else None if time is None else start + time
        if end is not None:
            ends.setdefault(driver, {})[lap] = end
    last = {driver: max(found) for driver, found in ends.items()}
    order = sorted(last, key=lambda d: (-last[d], ends[d][last[d]], d))
    out = []
    for place, driver in enumerate(order, 1):
        lap, leader = last[driver], order[0]
        ahead = ends[leader].get(lap)
        out.append((driver, place, lap, ends[driver][lap], last[leader] - lap,
                    None if ahead is None else ends[driver][lap] - ahead))
    return out


def _update(close_after_ms: int | None) -> Callable:
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.update((True, [], [], [], []))
            return
        closed, *held = state.get if state.exists else (False, [], [], [], [])
        if closed:
            return
        laps = {(d, n): (s, None if t < 0 else t) for d, n, s, t in zip(*held, strict=True)}
        for batch in batches:
            for row in batch.itertuples():
                laps[row.driver, int(row.lap_number)] = (
                    int(row.lap_start_ms), None if pd.isna(row.lap_time_ms) else int(row.lap_time_ms))
        columns = zip(*[(d, n, s, -1 if t is None else t) for (d, n), (s, t) in laps.items()], strict=True)
        state.update((False, *map(list, columns)))
        if close_after_ms is not None:
            state.setTimeoutDuration(close_after_ms)
        order = pd.DataFrame(running_order(laps), columns=["driver", "running_position", "laps_done", "last_end_ms",
                                                           "laps_down", "gap_ms"])
        order.insert(0, "session_id", key[0])
        order["gap_ms"] = order["gap_ms"].astype("Int64")
        yield order
    return update


def start_running_order(spark: SparkSession, source: str, sessions: DataFrame, root: str, glob: str | None = None,
                        files_per_trigger: int | None = None, close_after_ms: int | None = None) -> StreamingQuery:
    """Start the stream of lap files in the folder ``source``; the order is kept under ``root``.

    ``sessions`` tells races and sprints from other sessions, whose laps are
    left out. The stream ends when it has read all files there are; started
    again on the same ``root`` it goes on with new ones. With ``close_after_ms``
    it runs on until stopped, and lets a session's laps go when none has come
    for so long; later ones are then ignored.
    """
    reader = spark.readStream.schema(schemas.INPUT_TABLES["lap_times"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    timeout = GroupStateTimeout.NoTimeout if close_after_ms is None else GroupStateTimeout.ProcessingTimeTimeout
    laps = reader.parquet(source).join(sessions_of_type(sessions, RACE_TYPES), "session_id", "left_semi")
    orders = (laps.select("session_id", "driver", "lap_number", "lap_start_ms", "lap_time_ms").groupBy("session_id")
              .applyInPandasWithState(_update(close_after_ms), ORDER, _STATE, "update", timeout))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/orders/micro_batch={number}")

    writer = orders.writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(write)
    return (writer.trigger(availableNow=True) if close_after_ms is None else writer).start()


def read_running_order(spark: SparkSession, root: str) -> DataFrame:
    """The current order of every session: that of the last micro-batch which brought laps of it."""
    orders = spark.read.schema(f"{ORDER}, micro_batch long").parquet(f"{root}/orders")
    newest = F.max("micro_batch").over(Window.partitionBy("session_id"))
    return orders.withColumn("_newest", newest).where("micro_batch = _newest").drop("micro_batch", "_newest")
