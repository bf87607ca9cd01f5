"""Fixed schemas of the raw feeds, the ingest log and the seed.

Feeds are read with these schemas, never inferred. Every feed starts with its
record identity ``_key`` and version ``_id``; the current record is the
version with the highest ``_id``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_VERSION = (("_key", S), ("_id", L))
_SESSION = (("meeting_key", L), ("session_key", L))

FEEDS: dict[str, T.StructType] = {
    "car_data": _schema(*_VERSION, *_SESSION, ("driver_number", L), ("date", TS),
                        ("rpm", L), ("speed", L), ("n_gear", L), ("throttle", L),
                        ("brake", L), ("drs", L)),
    "location": _schema(*_VERSION, *_SESSION, ("driver_number", L), ("date", TS),
                        ("x", L), ("y", L), ("z", L)),
    "position": _schema(*_VERSION, *_SESSION, ("driver_number", L), ("date", TS),
                        ("position", L)),
    "intervals": _schema(*_VERSION, *_SESSION, ("driver_number", L),
                         ("gap_to_leader", S), ("interval", S), ("date", TS)),
    "laps": _schema(*_VERSION, *_SESSION, ("driver_number", L), ("lap_number", L),
                    ("date_start", TS), ("duration_sector_1", D),
                    ("duration_sector_2", D), ("duration_sector_3", D),
                    ("i1_speed", L), ("i2_speed", L), ("is_pit_out_lap", B),
                    ("lap_duration", D), ("segments_sector_1", S),
                    ("segments_sector_2", S), ("segments_sector_3", S),
                    ("st_speed", L)),
    "stints": _schema(*_VERSION, *_SESSION, ("stint_number", L), ("driver_number", L),
                      ("lap_start", L), ("lap_end", L), ("compound", S),
                      ("tyre_age_at_start", L), ("_date_start_last_lap", TS)),
    "weather": _schema(*_VERSION, *_SESSION, ("date", TS), ("air_temperature", D),
                       ("humidity", D), ("pressure", D), ("rainfall", L),
                       ("track_temperature", D), ("wind_direction", L),
                       ("wind_speed", D)),
    "pit": _schema(*_VERSION, *_SESSION, ("lap_number", L), ("driver_number", L),
                   ("date", TS), ("pit_duration", D), ("lane_duration", D),
                   ("stop_duration", D)),
    "race_control": _schema(*_VERSION, *_SESSION, ("date", TS), ("driver_number", L),
                            ("lap_number", L), ("category", S), ("flag", S),
                            ("scope", S), ("sector", L), ("qualifying_phase", L),
                            ("message", S)),
    "team_radio": _schema(*_VERSION, *_SESSION, ("driver_number", L), ("date", TS),
                          ("recording_url", S)),
    "drivers": _schema(*_VERSION, *_SESSION, ("driver_number", L),
                       ("broadcast_name", S), ("full_name", S), ("name_acronym", S),
                       ("team_name", S), ("team_colour", S), ("first_name", S),
                       ("last_name", S), ("headshot_url", S), ("country_code", S),
                       ("_index", L)),
    "championship_drivers": _schema(*_VERSION, *_SESSION, ("driver_number", L),
                                    ("position_start", L), ("position_current", L),
                                    ("points_start", D), ("points_current", D)),
    "championship_teams": _schema(*_VERSION, *_SESSION, ("team_name", S),
                                  ("_team_key", S), ("position_start", L),
                                  ("position_current", L), ("points_start", D),
                                  ("points_current", D)),
    "overtakes": _schema(*_VERSION, *_SESSION, ("overtaking_driver_number", L),
                         ("overtaken_driver_number", L), ("date", TS),
                         ("position", L)),
    "sessions": _schema(*_VERSION, ("session_key", L), ("session_type", S),
                        ("session_name", S), ("date_start", TS), ("date_end", TS),
                        ("meeting_key", L), ("circuit_key", L),
                        ("circuit_short_name", S), ("country_key", L),
                        ("country_code", S), ("country_name", S), ("location", S),
                        ("gmt_offset", S), ("year", L), ("is_cancelled", B),
                        ("_path", S)),
    "meetings": _schema(*_VERSION, ("meeting_key", L), ("meeting_name", S),
                        ("meeting_official_name", S), ("location", S),
                        ("country_key", L), ("country_code", S), ("country_name", S),
                        ("country_flag", S), ("circuit_key", L),
                        ("circuit_short_name", S), ("circuit_type", S),
                        ("circuit_info_url", S), ("circuit_image", S),
                        ("gmt_offset", S), ("date_start", TS), ("date_end", TS),
                        ("year", L), ("is_cancelled", B)),
}

# Columns each feed's landing contract requires, in contract order. Only the
# presence of the names is checked.
CONTRACTS: dict[str, list[str]] = {
    "car_data": ["driver_number", "date"],
    "location": ["driver_number", "date"],
    "position": ["driver_number", "date", "position"],
    "intervals": ["driver_number", "date"],
    "laps": ["driver_number", "lap_number"],
    "stints": ["driver_number", "stint_number", "lap_start", "lap_end"],
    "weather": ["date", "air_temperature", "humidity", "track_temperature",
                "wind_speed"],
    "pit": ["driver_number", "lap_number"],
    "race_control": [],
    "team_radio": ["driver_number", "recording_url"],
    "drivers": [],
    "championship_drivers": ["driver_number"],
    "championship_teams": ["_team_key"],
    "overtakes": ["overtaking_driver_number", "overtaken_driver_number", "date",
                  "position"],
    "sessions": ["session_key"],
    "meetings": ["meeting_key"],
}

# The first fourteen feed kinds carry the session columns; the calendar feeds
# (sessions, meetings) carry only their own key.
SESSION_SCOPED = [f for f in FEEDS if f not in ("sessions", "meetings")]


def required_columns(feed: str) -> list[str]:
    """Leading identity columns plus the contract's own list, in order."""
    lead = ["_key", "_id"]
    if feed in SESSION_SCOPED:
        lead += ["meeting_key", "session_key"]
    return lead + CONTRACTS[feed]


INGEST_OBJECTS = _schema(("run_id", S), ("source", S), ("dataset", S), ("year", L),
                         ("round", L), ("session_type", S), ("status", S),
                         ("row_count", L), ("uri", S), ("checksum", S),
                         ("schema_version", S), ("error_message", S),
                         ("logged_at", TS))

LATEST_OBJECTS = _schema(("source", S), ("dataset", S), ("year", L), ("round", L),
                         ("session_type", S), ("latest_ingest_run_id", S),
                         ("uri", S), ("row_count", L), ("checksum", S),
                         ("updated_at", TS))

TEAM_COLORS = _schema(("constructor_key", S), ("hex_color", S), ("color_name", S))
