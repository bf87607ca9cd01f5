"""Calendar logic: phases, dispatch, lookback and timetable flattening."""

import datetime as dt
import json

from pitwall import jobs
from pitwall.schemas import FEEDS


def _session(key, start, end, _id=1, **extra):
    row = dict.fromkeys(FEEDS["sessions"].fieldNames())
    row.update(_key=str(key), _id=_id, session_key=key, meeting_key=1,
               session_type="Race", session_name="Race", date_start=start, date_end=end)
    row.update(extra)
    return row


def test_bootstrap_only_when_empty(spark, tmp_path):
    calendar = spark.createDataFrame([(2024, json.dumps({"events": [
        {"meetingKey": "10", "gmtOffset": "00:00:00"}]}))], "year long, payload string")
    timetables = spark.createDataFrame([(10, json.dumps({"meetingContext": {"timetables": [
        {"meetingSessionKey": 7, "sessionType": "Race", "description": "Race",
         "startTime": "2024-05-05T16:00:00", "endTime": "2024-05-05T18:00:00"}]}}))],
        "meeting_key long, payload string")
    empty = spark.createDataFrame([], FEEDS["sessions"])
    target = str(tmp_path / "sessions")
    assert jobs.bootstrap_sessions(empty, calendar, timetables, target).count() == 1
    full = spark.read.parquet(target)
    assert jobs.bootstrap_sessions(full, calendar, timetables, target) is None
    assert spark.read.parquet(target).count() == 1
