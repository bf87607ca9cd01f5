"""Column functions: keys, parsing, compass points, offsets, durations."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.keys import surrogate_key
from pitwall.functions.parsing import seconds_from_text, wind_cardinal
from pitwall.functions.time import local_text_to_utc, run_id_text
from pitwall.plans.staging import stg_sessions
from pitwall.schemas import FEEDS


def test_surrogate_key_text_and_nulls(spark):
    schema = T.StructType([T.StructField("s", T.LongType()),
                           T.StructField("d", T.LongType()),
                           T.StructField("t", T.TimestampType())])
    ts = dt.datetime(2024, 5, 19, 13, 4, 5, 123000)
    df = spark.createDataFrame([(9158, 1, ts), (9158, None, None)], schema)
    got = [r[0] for r in df.select(surrogate_key(df.schema, "s", "d", "t")).collect()]
    want = [hashlib.md5(b"9158-1-2024-05-19 13:04:05.123000").hexdigest(),
            hashlib.md5(b"9158-<null>-<null>").hexdigest()]
    assert got == want


def test_wind_cardinal_bands(spark):
    values = [0, 22, 23, 67, 68, 112, 113, 157, 158, 202, 203, 247, 248, 292, 293,
              337, 338, 359, 360, 400, -90, None]
    want = ["N", "N", "NE", "NE", "E", "E", "SE", "SE", "S", "S", "SW", "SW", "W", "W",
            "NW", "NW", "N", "N", "N", "N", "N", None]
    df = spark.createDataFrame([(v,) for v in values], "d bigint")
    assert [r[0] for r in df.select(wind_cardinal("d")).collect()] == want


def test_seconds_from_text(spark):
    values = ["+3.5", "12", "-0.25", "+1 LAP", "1d", "1f", "", ".5", "3.", None]
    want = [3.5, 12.0, -0.25, None, None, None, None, None, None, None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    assert [r[0] for r in df.select(seconds_from_text("t")).collect()] == want


def test_local_text_to_utc_signed_offsets(spark):
    rows = [("2024-05-19T15:00:00", "02:00:00"), ("2024-05-19T15:00:00", "-05:30:00"),
            ("2024-05-19T15:00:00", "+00:00:00"), ("2024-05-19T15:00:00", "-00:30")]
    df = spark.createDataFrame(rows, "t string, o string")
    got = [r[0] for r in df.select(local_text_to_utc(F.col("t"), F.col("o"))).collect()]
    assert got == [dt.datetime(2024, 5, 19, 13, 0), dt.datetime(2024, 5, 19, 20, 30),
                   dt.datetime(2024, 5, 19, 15, 0), dt.datetime(2024, 5, 19, 15, 30)]


def test_run_id_format(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 19, 12, 0, 0),)], "t timestamp")
    assert df.select(run_id_text(F.col("t"))).first()[0] == "20240519T120000Z"


def test_session_minutes_truncate_toward_zero(spark):
    base = dict.fromkeys(FEEDS["sessions"].fieldNames())
    a = dict(base, _key="a", _id=1, session_key=1,
             date_start=dt.datetime(2024, 1, 1, 10, 0, 50),
             date_end=dt.datetime(2024, 1, 1, 10, 2, 10))
    b = dict(base, _key="b", _id=1, session_key=2,
             date_start=dt.datetime(2024, 1, 1, 10, 2, 10),
             date_end=dt.datetime(2024, 1, 1, 10, 0, 50))
    c = dict(base, _key="c", _id=1, session_key=3,
             date_start=dt.datetime(2024, 1, 1, 10, 0, 0), date_end=None)
    raw = spark.createDataFrame([a, b, c], FEEDS["sessions"])
    got = {r.session_key: r.session_duration_minutes for r in stg_sessions(raw).collect()}
    assert got == {1: 1, 2: -1, 3: None}
