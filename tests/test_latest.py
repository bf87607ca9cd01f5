"""The current-version operator: highest _id per _key, whole rows, exact."""

from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.operators.latest import latest_by_key

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]),
                          st.integers(1, 5), st.integers(0, 3)), max_size=25)


def brute_force(rows):
    best = {}
    for key, version, value in rows:
        if key not in best or version > best[key][0]:
            best[key] = (version, value)
    return best


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_latest_by_key_matches_brute_force(spark, rows):
    # Exact repeats share a value: the feed promises that rows equal in
    # (_key, _id) are copies.
    value_of = {}
    fixed = []
    for key, version, value in rows:
        value = value_of.setdefault((key, version), value)
        fixed.append((key, version, value))
    df = spark.createDataFrame(fixed, "_key string, _id bigint, v bigint")
    got = {r._key: (r._id, r.v) for r in latest_by_key(df).collect()}
    assert got == brute_force(fixed)
    again = latest_by_key(latest_by_key(df))
    assert sorted(again.collect()) == sorted(latest_by_key(df).collect())


def test_late_lower_version_loses(spark):
    rows = [("a", 2, 4), ("a", 1, 9), ("a", 2, 4)]
    df = spark.createDataFrame(rows, "_key string, _id bigint, position bigint")
    assert [tuple(r) for r in latest_by_key(df).collect()] == [("a", 2, 4)]
