"""The two reports agree with the section queries they summarise."""

from __future__ import annotations

from pitwall.plans import reports, timing


def _by(rows, *key):
    return {tuple(r[k] for k in key): r for r in rows}


def test_weekend_overview_repeats_the_headline(spark, sf001):
    overview = _by(reports.weekend_overview(spark, sf001).collect(), "series", "year", "round")
    headline = _by(timing.weekend_headline(spark, sf001).collect(), "series", "year", "round")
    assert set(overview) & set(headline)
    for key, row in overview.items():
        if key in headline:
            h = headline[key]
            assert (row.p1, row.p2, row.p3, row.pole_driver, row.pole_time) == \
                (h.p1, h.p2, h.p3, h.pole_driver, h.pole_time)


def test_season_analysis_matches_standings(spark, odd):
    analysis = reports.season_analysis(spark, odd).collect()
    headline = _by(timing.season_headline(spark, odd).collect(), "series", "year")
    standings = _by(timing.season_driver_standings(spark, odd).collect(),
                    "series", "year", "position")
    assert analysis
    for row in analysis:
        key = (row.series, row.year)
        h = headline[key]
        assert (row.rounds, row.leader, row.leader_points, row.leading_team) == \
            (h.rounds, h.leader, h.leader_points, h.leading_team)
        second = standings.get(key + (2,))
        assert row.runner_up == (second.driver if second else None)
        if second is not None and row.leader_points is not None:
            assert abs(row.lead_margin - (row.leader_points - second.points)) < 1e-9
