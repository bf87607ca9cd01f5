"""Repeated passages against a plain comparison of all windows."""

import random

import pytest
from tests.llm.rows import ODD_TEXTS, documents

from pitwall.llm.passages import drop_repeated_passages, levels


def _plain(texts, length):
    """What stays of each text, by comparing every run of words."""
    words = [(text or "").encode().split() for text in texts]
    runs = [[tuple(w[i:i + length]) for i in range(len(w) - length + 1)] for w in words]
    seen, kept = set(), []
    for text, own, found in zip(texts, words, runs):
        gone = {i + k for i, run in enumerate(found) if run in seen for k in range(length)}
        kept.append(None if text is None else b" ".join(
            word for i, word in enumerate(own) if i not in gone).decode())
        seen.update(found)
    return kept


def _texts(seed):
    """Made-up texts that share passages, some of them within the same text."""
    rng = random.Random(seed)
    draw = lambda n: [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)]
    shared = [draw(n) for n in (5, 12, 13, 14, 30, 90)]
    texts = []
    for _ in range(60):
        parts = [draw(rng.randint(0, 25))]
        for _ in range(rng.randint(0, 4)):
            passage = rng.choice(shared)
            start = rng.randint(0, 3)
            parts += [passage[start:], draw(rng.randint(0, 20))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(word for part in parts for word in part))
    return texts


@pytest.mark.parametrize("length", [1, 5, 13, 30])
def test_same_as_comparing_all_windows(spark, length):
    texts = ODD_TEXTS + _texts(length) + ["a b", None, "word " * 50]
    found = drop_repeated_passages(documents(spark, texts).repartition(5), length).collect()
    assert {row.doc_id: row.text for row in found} == dict(enumerate(_plain(texts, length)))
    assert all(row.n_words == len((texts[row.doc_id] or "").encode().split())
               and row.n_removed == row.n_words - len((row.text or "").split(" ") if row.text
                                                      else []) for row in found)


def test_repeated_and_missing_ids_and_clashing_names(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(3, passage, "x"), (3, f"new {passage}", "y"), (None, passage, "z"),
            (5, f"{passage} end", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, found string")
    got = drop_repeated_passages(df)
    assert got.columns == ["doc_id", "text", "found", "n_words", "n_removed"]
    assert sorted((row.found or "", row.text) for row in got.collect()) == [
        ("", "end"), ("x", passage), ("y", f"new {passage}"), ("z", passage)]
    assert drop_repeated_passages(df.limit(0)).count() == 0


def test_levels_double_up_to_the_length():
    assert [levels(n) for n in (1, 8, 13, 50)] == [[1], [8], [7, 13], [7, 13, 25, 50]]
