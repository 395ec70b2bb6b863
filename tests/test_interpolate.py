"""The as-of interpolation agrees with numpy.interp, repeated and out-of-range x included."""

from __future__ import annotations

import numpy as np

from pitwall.operators.interpolate import interpolate


def test_matches_numpy_interp(spark):
    rng = np.random.default_rng(7)
    knots, probes, expected = [], [], []
    for key in range(5):
        xs = np.sort(rng.uniform(0, 100, 30)).round(1)
        xs[10] = xs[9]  # a repeated position
        ys = rng.normal(0, 10, 30)
        for i, (x, y) in enumerate(zip(xs, ys)):
            knots.append((key, float(x), float(y), i))
        px = np.concatenate([rng.uniform(-10, 110, 40), xs[:5]])
        for x in px:
            probes.append((key, float(x)))
            # numpy with a repeated position: use the later knot of the tie
            last = np.searchsorted(xs, x, side="right") - 1
            if last < 0:
                expected.append((key, float(x), ys[0]))
            elif last >= len(xs) - 1:
                expected.append((key, float(x), ys[-1]))
            else:
                x0, x1, y0, y1 = xs[last], xs[last + 1], ys[last], ys[last + 1]
                expected.append((key, float(x), y0 + (x - x0) / (x1 - x0) * (y1 - y0)))
    k = spark.createDataFrame(knots, "key bigint, x double, y double, o bigint")
    p = spark.createDataFrame(probes, "key bigint, x double")
    got = interpolate(k, p, ["key"], "x", ["y"], order="o", suffix="_at").collect()
    got = sorted((r.key, r.x, r.y_at) for r in got)
    expected = sorted(expected)
    assert len(got) == len(expected)
    for (k1, x1, y1), (k2, x2, y2) in zip(got, expected):
        assert (k1, x1) == (k2, x2)
        assert abs(y1 - y2) < 1e-9


def test_distinct_positions_match_numpy_exactly(spark):
    xs = np.array([0.0, 1.0, 2.5, 4.0])
    ys = np.array([3.0, -1.0, 2.0, 8.0])
    px = np.array([-1.0, 0.0, 0.5, 2.5, 3.0, 4.0, 9.0])
    k = spark.createDataFrame([(1, float(x), float(y)) for x, y in zip(xs, ys)],
                              "key bigint, x double, y double")
    p = spark.createDataFrame([(1, float(x)) for x in px], "key bigint, x double")
    got = sorted((r.x, r.y_at) for r in interpolate(k, p, ["key"], "x", ["y"], suffix="_at")
                 .collect())
    assert np.allclose([g[1] for g in got], np.interp(px, xs, ys), atol=1e-12)


def test_probe_without_knots_is_null(spark):
    k = spark.createDataFrame([(1, 0.0, 1.0)], "key bigint, x double, y double")
    p = spark.createDataFrame([(2, 0.0)], "key bigint, x double")
    assert interpolate(k, p, ["key"], "x", ["y"]).first().y is None
