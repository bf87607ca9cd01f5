"""Stages of the corpus pipeline on rows with repeated and missing ids."""

import random

import corpus_pipeline
import pytest
from tests.llm.rows import SENTENCE

OTHER = " ".join(f"made{i} up{i % 7}" for i in range(30))
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def stage(spark, tmp_path):
    """Runs a stage on stored (id, text) rows; the benchmark holds one made-up item."""
    item = " ".join(random.Random(2).choices([f"item{i}" for i in range(99)], k=30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))

    def run(function, rows):
        path = str(tmp_path / function.__name__)
        rows = [(i, text.replace("ITEM", item), "en", "x", len(text)) for i, text in rows]
        spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(path)
        kept = function(spark, spark.read.parquet(path), str(tmp_path))
        assert kept.schema.simpleString() == spark.read.parquet(path).schema.simpleString()
        return sorted(((r.doc_id, r.text.replace(item, "ITEM")) for r in kept.collect()), key=str)
    return run


def test_one_document_of_each_group_stays(stage):
    rows = [(7, SENTENCE), (3, SENTENCE), (3, OTHER), (None, OTHER), (None, SENTENCE),
            (3, SENTENCE), (None, "alone and without an id")]
    assert stage(corpus_pipeline.drop_near_duplicates, rows) == [
        (3, OTHER), (3, SENTENCE), (None, "alone and without an id")]


def test_only_rows_with_a_benchmark_item_go(stage):
    rows = [(3, f"{OTHER} ITEM"), (3, OTHER), (None, f"ITEM {SENTENCE}"), (None, SENTENCE)]
    assert stage(corpus_pipeline.drop_benchmark_passages, rows) == [(3, OTHER), (None, SENTENCE)]
