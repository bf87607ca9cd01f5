"""Identity resolution: validity ranges, overlaps, unmapped ids, cut-over."""

import datetime as dt

from pitwall.plans import identity

D = dt.datetime


def test_resolve_by_validity_range_against_brute_force(spark):
    # Made-up crosswalk: car 5 was two different drivers over time, with an
    # overlap on one day where the later range wins.
    cw_rows = [("driver", "live", "5", "driver:AAA", D(2023, 1, 1), D(2023, 12, 31)),
               ("driver", "live", "5", "driver:BBB", D(2023, 12, 31), None),
               ("driver", "live", "7", "driver:CCC", None, D(2022, 1, 1)),
               ("team", "live", "5", "team:x", None, None)]
    cw = spark.createDataFrame(cw_rows, "entity string, provider string, provider_id "
                                        "string, normalized_id string, valid_from "
                                        "timestamp, valid_to timestamp")
    rec_rows = [(1, "live", "5", D(2023, 6, 1)), (2, "live", "5", D(2023, 12, 31)),
                (3, "live", "5", D(2024, 3, 1)), (4, "live", "7", D(2023, 1, 1)),
                (5, "live", None, D(2023, 1, 1)), (6, "other", "5", D(2023, 6, 1))]
    records = spark.createDataFrame(rec_rows, "rid long, provider string, "
                                              "driver_id string, at timestamp")
    got = {r.rid: r.norm for r in identity.resolve_ids(
        records, cw, "driver", "driver_id", "at", "norm", ["rid"]).collect()}

    def brute(provider, pid, at):
        best = None
        for ent, p, i, norm, lo, hi in cw_rows:
            if ent == "driver" and p == provider and i == pid and \
                    (lo is None or at >= lo) and (hi is None or at <= hi):
                if best is None or (lo or D.min) > (best[0] or D.min):
                    best = (lo, norm)
        return best[1] if best else None

    assert got == {rid: brute(p, i, at) for rid, p, i, at in rec_rows}
    missing = {(r.provider, r.provider_id): r.records for r in identity.unmapped_ids(
        records, cw, "driver", "driver_id", "at").collect()}
    assert missing == {("live", "7"): 1, ("other", "5"): 1}


def test_union_at_cutover(spark):
    older = spark.createDataFrame([(2017, "a"), (2018, "a"), (None, "c")], "year long, src string")
    newer = spark.createDataFrame([(2017, "b"), (2018, "b")], "year long, src string")
    got = {tuple(r) for r in identity.union_at_cutover(older, newer, "year", 2018).collect()}
    assert got == {(2017, "a"), (2018, "b"), (None, "c")}


def test_unmapped_uses_are_counted_by_id(spark):
    uses = spark.createDataFrame(
        [("driver", "1", 2024), ("driver", "1", 2026), ("driver", "1", 2025), ("driver", "1", None),
         ("team", "1", 2023), ("driver", "2", 2030)], "entity string, provider_id string, year long")
    crosswalk = spark.createDataFrame([("driver", "1", 2020, 2024), ("driver", "2", 2020, None)],
                                      "entity string, provider_id string, valid_from long, valid_to long")
    got = {tuple(r) for r in identity.unmapped_uses(uses, crosswalk).collect()}
    assert got == {("driver", "1", 3, 2025, 2026), ("team", "1", 1, 2023, 2023)}
