"""Toxicity, languages and line labels: odd rows, and accuracy on held-out texts."""

import os
import random

from pyspark.sql import functions as F
from tests.llm.rows import ODD_TEXTS, documents

from pitwall.llm import languages, line_labels, queries, toxicity


def test_held_out_languages_are_right(spark, medium):
    found = queries.document_languages(spark, medium).where("held_out")
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet")).where("lang IS NOT NULL")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95


def test_mixed_text_has_both_languages(spark):
    english, german = "the cat sat on the mat and then ", "der hund und die katze schlafen nicht "
    known = spark.createDataFrame([(1, english * 20, "en"), (2, german * 20, "de"), (3, None, "en"),
                                   (4, "x", None)], "doc_id long, text string, lang string")
    model = languages.fit(known)
    rows = languages.detect(documents(spark, [english * 9 + german * 3, *ODD_TEXTS, "12 !"]),
                            model).orderBy("doc_id").collect()
    assert rows[0].lang_pred == "en" and set(rows[0].languages) == {"en", "de"}
    assert [rows[i].lang_pred for i in (1, 2, 3, 4, len(rows) - 1)] == ["und"] * 5
    assert all(0 <= row.score <= 1 for row in rows)
    nothing = languages.detect(documents(spark, ["text"]), languages.fit(known.limit(0)))
    assert nothing.first().lang_pred == "und"


def test_toxicity_separates_held_out_texts(spark, medium):
    labels = spark.read.parquet(os.path.join(medium, "labels.parquet")).select("doc_id", "toxic")
    means = dict(queries.document_toxicity(spark, medium).where("held_out").join(labels, "doc_id")
                 .groupBy("toxic").agg(F.avg("score")).collect())
    assert means[1] > means[0] + 0.3


def test_toxicity_without_labels_is_constant(spark):
    docs = documents(spark, ODD_TEXTS, toxicity="replaced")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    rows = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert [row.toxicity for row in rows] == [0.0] * len(ODD_TEXTS)


def test_junk_lines_are_told_from_sentences(spark):
    good, junk = "This is a plain sentence about nothing much.", "### *** $$$ %%% BUY NOW!!! ###"
    texts = [("\n".join([good] * 2 + [f"Number {i} follows here, in words."] * 3), 1)
             for i in range(20)] + [("\n".join([good, junk, junk + str(i), junk]), 0) for i in range(20)]
    labelled = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)],
                                     "doc_id long, text string, quality int")
    field = line_labels.fit(labelled.drop("quality"), labelled)
    rng = random.Random(2)
    lines = [["".join(rng.choices("abcdefgh", k=5)) for _ in range(9)] for _ in range(9)]
    docs = documents(spark, ["\n".join(" ".join(line) + "." for line in lines),
                             "\n".join("### ".join(line) + "!!!" for line in lines), *ODD_TEXTS])
    rows = line_labels.judge(docs, field).orderBy("doc_id").collect()
    assert [row.kept for row in rows[:2]] == [True, False] and not rows[1].base_failed
    assert all(row.base_failed and not row.kept for row in rows[2:])
    assert [row.n_words for row in rows[2:7]] == [0, 0, 0, 0, 1]


def test_repeated_words_cover_whole_runs():
    assert line_labels.repeated_words(b"a b c d a b c x a b".split()) == 6
    assert line_labels.repeated_words(b"a a a a".split()) == 4
    assert line_labels.repeated_words([]) == 0
