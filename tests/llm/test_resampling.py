"""Features, the search for the cutoff and ranks against plain versions."""

import random
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.rows import ODD_TEXTS, documents

from pitwall.llm import resampling


def test_buckets_of_odd_texts():
    for text in [*ODD_TEXTS, "It's 5 o'clock: ÉCOLE École", "\x00a\x7fb"]:
        lower = re.sub("[A-Z]", lambda c: c.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        n, found = resampling._buckets(text and text.encode(), 10_000, 2)
        assert n == len(words)
        assert sorted(found.tolist()) == sorted(crc32(run.encode()) % 10_000 for run in runs)


def test_counts_and_gains(spark):
    counts = resampling.bucket_counts(documents(spark, ["a b", "b", None]), buckets=50, longest=1)
    assert counts.sum() == 3 and counts[crc32(b"b") % 50] == 2
    gains = resampling.bucket_gains(np.array([3, 0]), np.array([0, 1]))
    assert gains.tolist() == [-876, 1203]  # 1000 ln(5/12) and 1000 ln(10/3), floored


@pytest.mark.parametrize("few", [1, 40])
def test_cutoff_is_that_of_a_full_sort(spark, few):
    rng = random.Random(few)
    rows = [(rng.randint(0, 60), i) for i in range(499)] + [(30, None), (7, 3), (7, 3)]
    keys = spark.createDataFrame(rows, "score long, doc_id long").repartition(7).cache()
    order = sorted(rows, key=lambda row: (-row[0], row[1] is None, row[1] or 0))
    for rank in (0, 1, 250, 333, 501):
        assert resampling.find_cutoff(keys, rank, few) == order[rank]


def test_ranks_follow_scores(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 30), rng.randint(0, 9)) for i in range(300)] + [(5, 31, 9)] * 3
    df = spark.createDataFrame(rows, "doc_id long, n_words long, score long")
    found = resampling.draw(df, percent=25, least_words=20, few=10).collect()
    able = sorted((-s, i) for i, n, s in rows if n >= 20)
    drawn = sorted((row.rank, -row.score, row.doc_id) for row in found if row.rank)
    assert drawn == [(k + 1, *key) for k, key in enumerate(able[:len(able) // 4])]
    assert len(found) == len(rows)


def test_texts_like_the_target_are_drawn(spark):
    rng = random.Random(1)
    text = lambda words: " ".join(rng.choice(words) for _ in range(40))  # made-up texts
    texts = [text("abcd") for _ in range(300)] + [text("wxyz") for _ in range(100)]
    found = resampling.resample(documents(spark, texts + [None, ""], score="taken"),
                                documents(spark, [text("wxyz") for _ in range(9)]))
    drawn = [row.doc_id for row in found.collect() if row["rank"]]
    assert len(drawn) == 100 and sum(i >= 300 for i in drawn) > 90
    empty = documents(spark, [])
    assert resampling.resample(empty, empty).count() == 0
    assert found.where(F.col("doc_id") >= 400).select("weight", "n_features").distinct().collect(
        ) == [(0, 0)]
