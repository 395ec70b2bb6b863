"""Piecewise-linear lookup at arbitrary positions (an as-of join).

For each probe position ``x`` within a key, the value is linear between the
last knot at or before ``x`` and the knot after it; before the first knot it
is the first knot's value and after the last knot the last knot's value.

Spark has no as-of join in the DataFrame API, and a probes x knots join would
emit every pair within a key. Instead knots and probes are merged into one
stream per key and sorted by position: a forward ``last(..., ignorenulls)``
gives each probe the knot at or before it, and the same carry in descending
order gives the knot after it. One shuffle by key and two sorts; nothing is
paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def interpolate_merged(df: DataFrame, keys: list[str], x: str, values: list[str],
                       is_knot: Column, order: str | None = None,
                       suffix: str = "") -> DataFrame:
    """Interpolate ``values`` of the knot rows of ``df`` at its probe rows.

    ``is_knot`` tells knots from probes; both kinds share ``keys`` and the
    position ``x``. ``order`` breaks ties between knots at one position (the
    later one counts as "last"). Returns the probe rows with one column
    ``value + suffix`` per value; probes whose key has no knots get nulls.
    """
    kind = F.when(is_knot, F.lit(0)).otherwise(F.lit(1))
    ordering = F.col(order) if order else F.lit(0)
    knot = F.when(is_knot, F.struct(F.col(x).cast("double").alias("x"),
                                    *[F.col(v).cast("double").alias(f"y{i}")
                                      for i, v in enumerate(values)]))
    tagged = df.withColumns({"_kind": kind, "_ord": ordering, "_knot": knot})
    up = (Window.partitionBy(*keys).orderBy(F.col(x).asc(), F.col("_kind").asc(),
                                            F.col("_ord").asc())
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    down = (Window.partitionBy(*keys).orderBy(F.col(x).desc(), F.col("_kind").desc(),
                                              F.col("_ord").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (tagged.withColumn("_prev", F.last("_knot", ignorenulls=True).over(up))
               .withColumn("_next", F.last("_knot", ignorenulls=True).over(down))
               .filter(F.col("_kind") == 1))
    pos, prev, nxt = F.col(x).cast("double"), F.col("_prev"), F.col("_next")

    def value(i: int) -> Column:
        y0, y1 = prev[f"y{i}"], nxt[f"y{i}"]
        linear = y0 + (pos - prev["x"]) / (nxt["x"] - prev["x"]) * (y1 - y0)
        return F.when(prev.isNull(), y1).when(nxt.isNull(), y0).otherwise(linear)

    out = carried.withColumns({v + suffix: value(i) for i, v in enumerate(values)})
    return out.drop("_kind", "_ord", "_knot", "_prev", "_next")


def interpolate(knots: DataFrame, probes: DataFrame, keys: list[str], x: str,
                values: list[str], order: str | None = None, probe_x: str | None = None,
                suffix: str = "") -> DataFrame:
    """Probes with each of ``values`` interpolated from ``knots`` at ``probe_x``.

    ``knots`` holds ``keys``, the position ``x``, the ``values`` and an
    optional ``order`` column that breaks ties between knots at the same
    position. ``probes`` holds ``keys`` and the position column ``probe_x``
    (default ``x``) plus any other columns, which are passed through. The
    result columns are named ``value + suffix``.
    """
    probe_x = probe_x or x
    extra = [c for c in probes.columns if c not in keys and c != probe_x]
    k = knots.select(*keys, F.col(x).cast("double").alias("_x"),
                     *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)],
                     (F.col(order) if order else F.lit(0)).alias("_o"),
                     F.lit(True).alias("_is_knot"))
    p = probes.select(*keys, F.col(probe_x).cast("double").alias("_x"),
                      F.struct(*[F.col(c) for c in [probe_x, *extra]]).alias("_probe"),
                      F.lit(False).alias("_is_knot"))
    merged = k.unionByName(p, allowMissingColumns=True)
    names = [f"_v{i}" for i in range(len(values))]
    found = interpolate_merged(merged, keys, "_x", names, F.col("_is_knot"), order="_o",
                               suffix="_at")
    return found.select(*keys, *[F.col("_probe")[c].alias(c) for c in [probe_x, *extra]],
                        *[F.col(f"{n}_at").alias(v + suffix) for n, v in zip(names, values)])


def resample_channels(df: DataFrame, keys: list[str], x: str, linear: list[str],
                      held: list[str], is_knot: Column, order: str) -> DataFrame:
    """Probe rows of ``df`` with every channel read at their position.

    ``linear`` channels are interpolated, ``held`` ones keep the value of the
    last knot at or before the probe (before the first knot: its value). Each
    channel passes over knots where it is null and is null without any.
    """
    channels = linear + held
    knots = {c: F.when(is_knot & F.col(c).isNotNull(), F.struct(F.col(x).alias("x"), F.col(c).alias("y")))
             for c in channels}
    tagged = df.withColumns({"_probe": (~is_knot).cast("int"), **{f"_{c}": k for c, k in knots.items()}})
    by = [x, "_probe", order]
    up = (Window.partitionBy(*keys).orderBy(*[F.asc(c) for c in by])
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    down = (Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in by])
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (tagged.withColumns({f"_{c}_0": F.last(f"_{c}", ignorenulls=True).over(up) for c in channels})
               .withColumns({f"_{c}_1": F.last(f"_{c}", ignorenulls=True).over(down) for c in channels})
               .filter("_probe = 1"))

    def value(c: str) -> Column:
        before, after = F.col(f"_{c}_0"), F.col(f"_{c}_1")
        if c in held:
            return F.coalesce(before["y"], after["y"])
        share = (F.col(x) - before["x"]) / (after["x"] - before["x"])
        return F.coalesce(before["y"] + share * (after["y"] - before["y"]), before["y"], after["y"])

    return carried.select(*keys, x, *[value(c).alias(c) for c in channels])
