"""Reporting marts, leaderboards and result measures.

Marts aggregate each fact on its own before joining, so two facts never fan
out against each other. Leaderboards rank within each series and always end
the order with the entity key, so ties rank the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import join_null_safe
from pitwall.operators.star import era_of


def _count_true(flag: str) -> F.Column:
    return F.count_if(F.col(flag)).cast("bigint")


def _titles(standings: DataFrame, keys: list[str], name: str = "championships") -> DataFrame:
    return standings.groupBy(*keys).agg(_count_true("is_champion").alias(name))


def driver_career(results: DataFrame, standings: DataFrame, drivers: DataFrame) -> DataFrame:
    """Career totals per driver; drivers without results or a dimension row are absent."""
    keys = ["series", "driver_id"]
    totals = results.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("race_entries"),
        _count_true("is_win").alias("wins"),
        _count_true("is_podium").alias("podiums"),
        _count_true("is_pole").alias("poles"),
        _count_true("is_points_scorer").alias("points_finishes"),
        _count_true("is_dnf").alias("dnfs"),
        F.sum("points").alias("career_points"),
        F.min("season_year").alias("first_season"),
        F.max("season_year").alias("last_season"),
        F.count_distinct("season_year").alias("seasons_contested"),
    )
    titles = _titles(standings, keys)
    names = drivers.select(*keys, "full_name", "driver_code", "nationality")
    return (totals.join(names, keys, "inner").join(titles, keys, "left")
            .select(
                *keys, "full_name", "driver_code", "nationality", "first_season", "last_season",
                "seasons_contested", "race_entries",
                F.coalesce("championships", F.lit(0)).cast("bigint").alias("championships"),
                "wins", "podiums", "poles", "points_finishes", "dnfs", "career_points",
                F.round(F.col("wins") / F.col("race_entries"), 4).alias("win_rate"),
                F.round(F.col("podiums") / F.col("race_entries"), 4).alias("podium_rate"),
            ))


def constructor_career(results: DataFrame, standings: DataFrame,
                       constructors: DataFrame) -> DataFrame:
    """Career totals per constructor.

    Races entered and wins count distinct races (a one-two is one win);
    podiums and poles count cars.
    """
    keys = ["series", "constructor_id"]
    race = F.struct("season_year", "round_number")
    totals = results.groupBy(*keys).agg(
        F.count_distinct(race).alias("races_entered"),
        F.count_distinct(F.when(F.col("is_win"), race)).alias("wins"),
        _count_true("is_podium").alias("podium_finishes"),
        _count_true("is_pole").alias("poles"),
        F.sum("points").alias("career_points"),
        F.min("season_year").alias("first_season"),
        F.max("season_year").alias("last_season"),
        F.count_distinct("season_year").alias("seasons_contested"),
    )
    titles = _titles(standings, keys)
    names = constructors.select(*keys, "constructor_name", "nationality")
    return (totals.join(names, keys, "inner").join(titles, keys, "left")
            .select(
                *keys, "constructor_name", "nationality", "first_season", "last_season",
                "seasons_contested", "races_entered",
                F.coalesce("championships", F.lit(0)).cast("bigint").alias("championships"),
                "wins", "podium_finishes", "poles", "career_points",
            ))


def season_summary(results: DataFrame, driver_standings: DataFrame,
                   constructor_standings: DataFrame, drivers: DataFrame,
                   constructors: DataFrame) -> DataFrame:
    """Per season: races, drivers and constructors with both champions' names.

    A null id counts as one value among the drivers or constructors. Two
    champion rows in a season give one row per combination.
    """
    keys = ["series", "season_year"]
    counts = results.groupBy(*keys).agg(
        F.count_distinct("round_number").alias("races"),
        (F.count_distinct("driver_id")
         + F.max(F.col("driver_id").isNull().cast("int"))).alias("drivers"),
        (F.count_distinct("constructor_id")
         + F.max(F.col("constructor_id").isNull().cast("int"))).alias("constructors"),
    )
    champ_driver = (driver_standings.filter(F.col("is_champion"))
                    .join(drivers.select("series", "driver_id", "full_name"),
                          ["series", "driver_id"], "inner")
                    .select(*keys, F.col("full_name").alias("champion_driver")))
    champ_team = (constructor_standings.filter(F.col("is_champion"))
                  .join(constructors.select("series", "constructor_id", "constructor_name"),
                        ["series", "constructor_id"], "inner")
                  .select(*keys, F.col("constructor_name").alias("champion_constructor")))
    return (join_null_safe(join_null_safe(counts, champ_driver, keys, "left"), champ_team, keys, "left")
            .select(*keys, F.col("races").cast("bigint").alias("races"),
                    F.col("drivers").cast("bigint").alias("drivers"),
                    F.col("constructors").cast("bigint").alias("constructors"),
                    "champion_driver", "champion_constructor"))


def ranked(df: DataFrame, partition: list[str], order: list[F.Column], n: int | None) -> DataFrame:
    """Rank rows 1, 2, ... within ``partition`` and keep the first ``n``.

    Spark turns ``row_number() <= n`` into a per-partition group limit that
    runs before the shuffle, so only ``n`` rows per group cross the network.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    out = df.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return out.filter(F.col("rank") <= n) if n is not None else out


def top_drivers(career: DataFrame, n: int = 15) -> DataFrame:
    """Drivers with most wins per series."""
    return ranked(career, ["series"], [F.desc("wins"), F.asc("driver_id")], n).select(
        "series", "rank", "driver_id", "full_name", "wins", "race_entries", "podiums",
        "championships", "win_rate")


def top_champions(career: DataFrame, n: int = 15) -> DataFrame:
    """Title holders per series by titles, then wins."""
    return ranked(career.filter(F.col("championships") > 0), ["series"],
                  [F.desc("championships"), F.desc("wins"), F.asc("driver_id")], n).select(
        "series", "rank", "driver_id", "full_name", "championships", "wins")


def top_constructors(career: DataFrame, n: int = 15) -> DataFrame:
    """Constructors with most wins per series."""
    return ranked(career, ["series"], [F.desc("wins"), F.asc("constructor_id")], n).select(
        "series", "rank", "constructor_id", "constructor_name", "wins", "races_entered",
        "championships")


def recent_champions(summary: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` latest seasons per series, keeping every champion row of them."""
    w = Window.partitionBy("series").orderBy(F.desc("season_year"))
    return (summary.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= n)
            .select("series", "season_year", "champion_driver", "champion_constructor"))


def result_measures(results: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Wins, podiums, poles, entries, points, retirements, win and finish rate.

    ``by`` is any list of fact or dimension columns already on ``results``;
    it stands in for a report's filter context. Wins count rows here.
    """
    by = by or ["series", "season_year", "driver_id"]
    return results.groupBy(*by).agg(
        F.count(F.lit(1)).alias("race_entries"),
        _count_true("is_win").alias("wins"),
        _count_true("is_podium").alias("podiums"),
        _count_true("is_pole").alias("poles"),
        F.sum("points").alias("points"),
        _count_true("is_dnf").alias("dnfs"),
        (F.count_if(F.col("is_win")) / F.count(F.lit(1))).alias("win_rate"),
        (F.count_if(~F.col("is_dnf")) / F.count(F.lit(1))).alias("finish_rate"),
    )


def championships(standings: DataFrame, by: list[str]) -> DataFrame:
    """Count of champion rows in driver standings per ``by`` (any standings columns)."""
    return standings.groupBy(*by).agg(_count_true("is_champion").alias("championships"))


def championship_counts(standings: DataFrame, drivers: DataFrame) -> DataFrame:
    """Driver titles per nationality; nationalities without titles show 0.

    Titles are counted per driver first and joined to the driver dimension
    afterwards, so repeated standings rows never multiply dimension rows.
    """
    per_driver = _titles(standings, ["series", "driver_id"])
    return (drivers.select("series", "driver_id", "nationality")
            .join(per_driver, ["series", "driver_id"], "left")
            .groupBy("series", "nationality")
            .agg(F.coalesce(F.sum("championships"), F.lit(0)).cast("bigint")
                 .alias("championships")))


def avg_pit_stop(pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    """Mean stop duration per season and circuit; unknown races group under null."""
    race_circuit = races.select("series", "season_year", "round_number", "circuit_id")
    return (pit_stops.join(race_circuit, ["series", "season_year", "round_number"], "left")
            .groupBy("series", "season_year", "circuit_id")
            .agg(F.count(F.lit(1)).alias("stops"),
                 F.avg("duration_seconds").alias("avg_duration_seconds")))


def pole_time(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Fastest qualifying lap ever set at each circuit."""
    race_circuit = races.select("series", "season_year", "round_number", "circuit_id")
    return (qualifying.join(race_circuit, ["series", "season_year", "round_number"], "left")
            .groupBy("series", "circuit_id")
            .agg(F.min("best_qualifying_seconds").alias("pole_time_seconds"),
                 F.count_distinct("season_year", "round_number").alias("sessions")))


def era_leaderboard(results: DataFrame, standings: DataFrame, seasons: DataFrame) -> DataFrame:
    """Titles, wins, podiums and points per driver and era.

    Results and titles are aggregated separately and then joined, so titles
    are not multiplied by race entries.
    """
    era = seasons.select("series", "season_year", "era")
    keys = ["series", "era", "driver_id"]
    on_results = (results.join(era, ["series", "season_year"], "left")
                  .groupBy(*keys)
                  .agg(_count_true("is_win").alias("wins"),
                       _count_true("is_podium").alias("podiums"),
                       F.sum("points").alias("points")))
    titles = _titles(standings.join(era, ["series", "season_year"], "left"), keys, "titles")
    # Seasons missing from the season table have a null era, which must find its titles too.
    titles = titles.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (on_results.join(titles, same, "left")
            .select(*keys, F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"),
                    "wins", "podiums", "points"))


def constructor_dominance(results: DataFrame) -> DataFrame:
    """Wins per constructor and season, with the share of the season's won races."""
    season = ["series", "season_year"]
    won = (results.groupBy(*season)
           .agg(F.count_distinct(F.when(F.col("is_win"), F.col("round_number")))
                .alias("_won_races")))
    per_team = results.groupBy(*season, "constructor_id").agg(
        _count_true("is_win").alias("wins"),
        F.count(F.lit(1)).alias("race_entries"))
    return (join_null_safe(per_team, won, season, "left")
            .select(*season, "constructor_id", "wins", "race_entries",
                    F.try_divide(F.col("wins"), F.nullif(F.col("_won_races"), F.lit(0)))
                    .alias("share")))


def circuit_race_counts(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Races held per circuit (scheduled ones included), with coordinates."""
    counts = races.groupBy("series", "circuit_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.min("season_year").alias("first_season"),
        F.max("season_year").alias("last_season"))
    place = circuits.select("series", "circuit_id", "circuit_name", "latitude", "longitude")
    return (counts.join(place, ["series", "circuit_id"], "left")
            .select("series", "circuit_id", "circuit_name", "latitude", "longitude", "races",
                    "first_season", "last_season"))


def season_results_matrix(results: DataFrame, rounds: int = 24) -> DataFrame:
    """Driver by round grid of finishing positions, rounds 1 to ``rounds``.

    The pivot values are listed, so Spark needs no extra pass to find them.
    """
    values = list(range(1, rounds + 1))
    wide = (results.groupBy("series", "season_year", "driver_id")
            .pivot("round_number", values)
            .agg(F.first("finish_position", ignorenulls=True)))
    cols = [F.col(str(r)).cast("bigint").alias(f"round_{r}") for r in values]
    return wide.select("series", "season_year", "driver_id", *cols)


def _by_dimension(fact: DataFrame, dimensions: dict[str, str], *measures: F.Column) -> DataFrame:
    """``measures`` of ``fact`` per series and value of each dimension; values become text."""
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(c).cast("string").alias("value"))
                      for name, c in dimensions.items()])
    return (fact.withColumn("_by", F.explode(pairs)).groupBy("series", "_by.dimension", "_by.value")
            .agg(*measures))


def report_measures(results: DataFrame, qualifying: DataFrame, pit_stops: DataFrame, standings: DataFrame,
                    races: DataFrame, seasons: DataFrame) -> DataFrame:
    """All report measures by season, era, race, driver, constructor, status and circuit.

    ``results`` are the enriched ones, which carry the status. Each fact is
    reduced by itself and the few rows left are put together. A measure whose
    fact lacks a dimension is null there.
    """
    eras = seasons.groupBy("series", "season_year").agg(F.min("era").alias("era"))
    race = ["series", "season_year", "round_number"]
    circuits = races.groupBy(*race).agg(F.min("circuit_id").alias("circuit_id"))
    name = F.concat(F.col("season_year").cast("string"), F.lit("|"), F.col("round_number").cast("string"))

    def with_era(fact: DataFrame) -> DataFrame:
        return fact.join(eras, ["series", "season_year"], "left")

    def of_races(fact: DataFrame) -> DataFrame:
        return with_era(fact).withColumn("race", name)

    season = {"season": "season_year", "era": "era"}
    driver, team = {"driver": "driver_id"}, {"constructor": "constructor_id"}
    place = {"race": "race", "circuit": "circuit_id"}
    flags = {"wins": "is_win", "podiums": "is_podium", "poles": "is_pole", "dnfs": "is_dnf"}
    parts = [
        _by_dimension(of_races(results), {**season, **driver, **team, **place, "status": "status_text"},
                      F.count(F.lit(1)).alias("race_entries"), F.sum("points").alias("points"),
                      F.count_if(~F.col("is_dnf")).alias("finishes"),
                      *[_count_true(flag).alias(c) for c, flag in flags.items()]),
        _by_dimension(of_races(qualifying.join(circuits, race, "left")), {**season, **driver, **team, **place},
                      F.min("best_qualifying_seconds").alias("pole_time_s")),
        _by_dimension(of_races(pit_stops.join(circuits, race, "left")), {**season, **driver, **place},
                      F.avg("duration_seconds").alias("avg_pit_stop_s")),
        _by_dimension(with_era(standings), {**season, **driver, **team},
                      _count_true("is_champion").alias("championships")),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    # Every measure comes from one part, so its maximum is its only value.
    counts = ["race_entries", "wins", "podiums", "poles", "dnfs", "finishes", "championships"]
    values = ["points", "avg_pit_stop_s", "pole_time_s"]
    found = together.groupBy("series", "dimension", "value").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counts], *[F.max(c).alias(c) for c in values])
    titled = F.col("dimension").isin(*season, *driver, *team)
    return found.select(
        "series", "dimension", "value", "race_entries", "wins", "podiums", "poles", "points", "dnfs",
        F.try_divide("wins", "race_entries").alias("win_rate"),
        F.try_divide("finishes", "race_entries").alias("finish_rate"),
        F.when(titled, F.col("championships")).alias("championships"), "avg_pit_stop_s", "pole_time_s")
