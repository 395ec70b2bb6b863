"""Declared schemas: nothing is inferred on read.

Input tables are read with these schemas. Landed API pages are parsed with one
schema per collection in which every JSON leaf is text; numbers and dates are
cast after flattening, so a quoted number never turns null silently.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def _text(*names: str) -> list[tuple[str, object]]:
    return [(n, StringType()) for n in names]


# ---------------------------------------------------------------- input tables

FEED_PAGES = _struct(
    ("page_id", LongType()),
    ("batch_id", LongType()),
    ("series", StringType()),
    ("collection", StringType()),
    ("season", LongType()),
    ("round", LongType()),
    ("page_offset", LongType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

STATUS_GROUPS = _struct(("status", StringType()), ("status_group", StringType()))

CORNER = _struct(("number", LongType()), ("letter", StringType()), ("distance", DoubleType()))

TIMING_SESSIONS = _struct(
    ("session_id", LongType()),
    ("series", StringType()),
    ("year", LongType()),
    ("round", LongType()),
    ("event_name", StringType()),
    ("country", StringType()),
    ("location", StringType()),
    ("session_type", StringType()),
    ("session_start", TimestampType()),
    ("rotation", DoubleType()),
    ("corners", ArrayType(CORNER)),
)

SESSION_RESULTS = _struct(
    ("session_id", LongType()),
    ("driver", StringType()),
    ("full_name", StringType()),
    ("team", StringType()),
    ("grid_position", DoubleType()),
    ("position", DoubleType()),
    ("points", DoubleType()),
    ("status", StringType()),
    ("time_ms", LongType()),
)

LAP_TIMES = _struct(
    ("session_id", LongType()),
    ("driver", StringType()),
    ("lap_number", LongType()),
    ("lap_time_ms", LongType()),
    ("sector1_ms", LongType()),
    ("sector2_ms", LongType()),
    ("sector3_ms", LongType()),
    ("compound", StringType()),
    ("stint", LongType()),
    ("tyre_life", DoubleType()),
    ("lap_start_ms", LongType()),
)

CAR_SAMPLES = _struct(
    ("session_id", LongType()),
    ("driver", StringType()),
    ("session_time_ms", LongType()),
    ("speed", DoubleType()),
    ("throttle", DoubleType()),
    ("brake", BooleanType()),
    ("gear", LongType()),
    ("x", DoubleType()),
    ("y", DoubleType()),
)

INPUT_TABLES = {
    "feed_pages": FEED_PAGES,
    "status_groups": STATUS_GROUPS,
    "timing_sessions": TIMING_SESSIONS,
    "session_results": SESSION_RESULTS,
    "lap_times": LAP_TIMES,
    "car_samples": CAR_SAMPLES,
}

# Season dataset as saved to Parquet / CSV (one row per driver and round).
SEASON_DATASET = _struct(
    ("series", StringType()),
    ("year", LongType()),
    ("round", LongType()),
    ("event_name", StringType()),
    ("country", StringType()),
    ("driver", StringType()),
    ("full_name", StringType()),
    ("team", StringType()),
    ("grid", DoubleType()),
    ("position", DoubleType()),
    ("points", DoubleType()),
    ("status", StringType()),
)

# ------------------------------------------------------------ JSON page items

DRIVER = _struct(*_text("driverId", "permanentNumber", "code", "url", "givenName",
                        "familyName", "dateOfBirth", "nationality"))
CONSTRUCTOR = _struct(*_text("constructorId", "url", "name", "nationality"))
LOCATION = _struct(*_text("lat", "long", "locality", "country"))
CIRCUIT = _struct(*_text("circuitId", "url", "circuitName"), ("Location", LOCATION))
SEASON_ITEM = _struct(*_text("season", "url"))
STATUS_ITEM = _struct(*_text("statusId", "count", "status"))
RACE_FIELDS = [*_text("season", "round", "url", "raceName"), ("Circuit", CIRCUIT),
               *_text("date", "time")]
RACE_ITEM = _struct(*RACE_FIELDS)

RESULT_ITEM = _struct(
    *_text("number", "position", "positionText", "points"),
    ("Driver", DRIVER),
    ("Constructor", CONSTRUCTOR),
    *_text("grid", "laps", "status"),
    ("Time", _struct(*_text("millis", "time"))),
    ("FastestLap", _struct(*_text("rank", "lap"), ("Time", _struct(*_text("time"))))),
)
QUALIFYING_ITEM = _struct(
    *_text("number", "position"),
    ("Driver", DRIVER),
    ("Constructor", CONSTRUCTOR),
    *_text("Q1", "Q2", "Q3"),
)
PIT_STOP_ITEM = _struct(*_text("driverId", "lap", "stop", "time", "duration"))
DRIVER_STANDING_ITEM = _struct(
    *_text("position", "positionText", "points", "wins"),
    ("Driver", DRIVER),
    ("Constructors", ArrayType(CONSTRUCTOR)),
)
CONSTRUCTOR_STANDING_ITEM = _struct(
    *_text("position", "positionText", "points", "wins"),
    ("Constructor", CONSTRUCTOR),
)

# Where each collection keeps its list inside MRData.
LIST_PATHS = {
    "seasons": ("SeasonTable", "Seasons"),
    "circuits": ("CircuitTable", "Circuits"),
    "drivers": ("DriverTable", "Drivers"),
    "constructors": ("ConstructorTable", "Constructors"),
    "status": ("StatusTable", "Status"),
    "races": ("RaceTable", "Races"),
    "results": ("RaceTable", "Races"),
    "qualifying": ("RaceTable", "Races"),
    "pit_stops": ("RaceTable", "Races"),
    "driver_standings": ("StandingsTable", "StandingsLists"),
    "constructor_standings": ("StandingsTable", "StandingsLists"),
}

HISTORY_WIDE = ("seasons", "circuits", "drivers", "constructors", "status", "races")
PER_SEASON = ("results", "qualifying", "pit_stops", "driver_standings", "constructor_standings")
COLLECTIONS = HISTORY_WIDE + PER_SEASON


def _race_with(list_name: str, item: StructType) -> StructType:
    return _struct(*RACE_FIELDS, (list_name, ArrayType(item)))


# The element type of each collection's list.
ITEM_TYPES = {
    "seasons": SEASON_ITEM,
    "circuits": CIRCUIT,
    "drivers": DRIVER,
    "constructors": CONSTRUCTOR,
    "status": STATUS_ITEM,
    "races": RACE_ITEM,
    "results": _race_with("Results", RESULT_ITEM),
    "qualifying": _race_with("QualifyingResults", QUALIFYING_ITEM),
    "pit_stops": _race_with("PitStops", PIT_STOP_ITEM),
    "driver_standings": _struct(*_text("season", "round"),
                                ("DriverStandings", ArrayType(DRIVER_STANDING_ITEM))),
    "constructor_standings": _struct(*_text("season", "round"),
                                     ("ConstructorStandings",
                                      ArrayType(CONSTRUCTOR_STANDING_ITEM))),
}


def envelope(collection: str, item: object | None = None) -> StructType:
    """Schema of a page body that keeps only ``collection``'s list.

    ``item`` overrides the element type; ``StringType()`` keeps every element
    as its JSON text.
    """
    table, list_name = LIST_PATHS[collection]
    element = ITEM_TYPES[collection] if item is None else item
    return _struct(("MRData", _struct((table, _struct((list_name, ArrayType(element)))))))


def generic_envelope() -> StructType:
    """Schema of a page body holding every known list as JSON text elements."""
    tables: dict[str, set[str]] = {}
    for table, list_name in LIST_PATHS.values():
        tables.setdefault(table, set()).add(list_name)
    return _struct(("MRData", _struct(*[
        (table, _struct(*[(name, ArrayType(StringType())) for name in sorted(names)]))
        for table, names in sorted(tables.items())
    ])))
