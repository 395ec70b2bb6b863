"""Race pace with the effects of tyres and fuel taken out.

A lap time is modelled as driver level + compound level + fuel x lap number
+ wear x tyre age. Spark reduces the laps to sums per driver; what is left to
solve is one small system of equations per session.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.laps import (FITTED_COMPOUNDS, LAP_KEY, RACE_TYPES, SESSION_DRIVER, fitted_laps,
                                    sessions_of_type, tyre_degradation)

_PACE = ("session_id long, driver string, laps long, pace_gap_s double, fuel_s_per_lap double, "
         "wear_s_per_lap double")


def _fit_session(drivers: pd.DataFrame) -> pd.DataFrame:
    """Ridge fit of one session from its drivers' sums.

    Driver levels carry no penalty, so each driver's laps are centred on their
    means first, and the levels follow from the means afterwards.
    """
    n = drivers["laps"].to_numpy(float)
    means = np.stack(drivers["means"])
    size = means.shape[1]
    spread = np.stack(drivers["products"]).reshape(-1, size, size) - n[:, None, None] * (
        means[:, :, None] * means[:, None, :])
    total = spread.sum(axis=0)
    effects = np.linalg.solve(total[:-1, :-1] + np.eye(size - 1), total[:-1, -1])
    level = means[:, -1] - means[:, :-1] @ effects
    return drivers[["session_id", "driver", "laps"]].assign(
        pace_gap_s=level - level.min(), fuel_s_per_lap=effects[-2], wear_s_per_lap=effects[-1])


def corrected_race_pace(quick: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each driver's gap in underlying pace to the fastest driver of a race or sprint.

    Uses laps quick in their session with a known compound and tyre age. The
    squares of compound levels, fuel and wear are penalised with weight 1, so
    the fit has one solution even where drivers, tyres and laps coincide.
    """
    laps = (quick.filter(F.col("quick_in_session") & F.col("tyre_life").isNotNull()
                         & F.col("compound").isin(*FITTED_COMPOUNDS))
            .join(sessions_of_type(sessions, RACE_TYPES), "session_id", "left_semi"))
    # Times count from the session's best lap, which keeps the sums small and exact.
    best = laps.groupBy("session_id").agg(F.min("lap_time_ms").alias("best_ms"))
    terms = [*[(F.col("compound") == c).cast("double") for c in FITTED_COMPOUNDS],
             F.col("lap_number").cast("double"), F.col("tyre_life"),
             (F.col("lap_time_ms") - F.col("best_ms")) / 1000.0]
    sums = (laps.join(best, "session_id").groupBy(*SESSION_DRIVER)
            .agg(F.count(F.lit(1)).alias("laps"), F.array(*[F.avg(a) for a in terms]).alias("means"),
                 F.array(*[F.sum(a * b) for a in terms for b in terms]).alias("products")))
    return sums.groupBy("session_id").applyInPandas(_fit_session, _PACE)


RESAMPLES, AT_ONCE = 4000, 500
BOUNDS = (2.5, 97.5)  # percentiles of the resampled slopes
#: Chances that a Poisson number of mean 1 is at most 0, 1, 2, ...
_POISSON = np.exp(-1) * np.cumsum(1 / np.cumprod([1.0, *range(1, 18)]))


def hashed_weights(keys: np.ndarray, first: int, count: int) -> np.ndarray:
    """Poisson weights of mean 1 for each key in resamples ``first`` to ``first + count``, the same on every run."""
    x = keys.astype(np.uint64)[:, None] + np.arange(first + 1, first + count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return np.searchsorted(_POISSON, (x >> np.uint64(11)) * 2.0 ** -53, side="right").astype(float)


def resampled_slopes(keys: np.ndarray, age: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    """Slope of the weighted line of ``seconds`` over ``age`` in every resample that has one."""
    out = []
    x, y = age - age.mean(), seconds - seconds.mean()
    for first in range(0, RESAMPLES, AT_ONCE):
        w = hashed_weights(keys, first, AT_ONCE)
        varied = np.where(w > 0, x[:, None], -np.inf).max(axis=0) > np.where(w > 0, x[:, None], np.inf).min(axis=0)
        w = w[:, varied]
        n, sx, sy = w.sum(axis=0), x @ w, y @ w
        out.append((n * ((x * y) @ w) - sx * sy) / (n * ((x * x) @ w) - sx * sx))
    return np.concatenate(out)


def _interval(laps: pd.DataFrame) -> pd.DataFrame:
    laps = laps.sort_values("key", ignore_index=True)
    slopes = resampled_slopes(laps["key"].to_numpy(), laps["tyre_life"].to_numpy(), laps["lap_time_ms"].to_numpy() / 1000)
    low, high = np.percentile(slopes, BOUNDS) if len(slopes) else (None, None)
    return pd.DataFrame({"session_id": laps["session_id"].iloc[:1], "compound": laps["compound"].iloc[:1],
                         "lower_s_per_lap": low, "upper_s_per_lap": high})


def tyre_wear_interval(quick: DataFrame) -> DataFrame:
    """95% interval around every fitted tyre degradation rate, by resampling the laps behind it.

    Each lap's weights come from a hash of its key, so they depend neither on
    the order of rows nor on the run. A group is the laps on one compound in one session.
    """
    fits = tyre_degradation(quick).where("slope_s_per_lap is not null").drop("base_lap_s")
    group = ["session_id", "compound"]
    intervals = (fitted_laps(quick).join(fits.select(*group), group, "left_semi")
                 .select(*group, F.xxhash64(*LAP_KEY).alias("key"), "tyre_life", "lap_time_ms").groupBy(*group)
                 .applyInPandas(_interval, "session_id long, compound string, lower_s_per_lap double, upper_s_per_lap double"))
    return fits.join(intervals, group).select(*group, "laps", "slope_s_per_lap", "lower_s_per_lap", "upper_s_per_lap")
