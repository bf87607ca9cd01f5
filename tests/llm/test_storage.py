"""The web archive and the placement of documents on shards."""

import base64
import hashlib
import os
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tests.llm.rows import ODD_TEXTS, documents

from pitwall.llm import archive, sharding
from pitwall.llm.components import CLEAN_UP, stored
from pitwall.session import new_folder


@pytest.mark.parametrize("least_bytes", [0, 10])
def test_archive_returns_every_record(spark, least_bytes):
    texts = [*ODD_TEXTS, None, "a"]
    pages = documents(spark, texts, url="http://example.com/\r\nx").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"})
    folder = new_folder(spark, "archive")
    archive.write_archive(pages, folder, least_bytes)
    assert spark.read.parquet(f"{folder}/payloads").count() == len({t or "" for t in texts})
    rows = archive.read_archive(spark, folder).orderBy("page_id").collect()
    last = {text or "": i for i, text in enumerate(texts)}
    assert len(rows) == len(texts)
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        body = (text or "").encode()
        first = last[text or ""] if len(body) >= least_bytes else i
        assert bytes(row.payload) == body and row.header.endswith("\r\n\r\n")
        assert base64.b32encode(hashlib.sha1(body).digest()).decode() in row.header
        assert ("WARC-Type: revisit" in row.header) == (first != i)
        assert first == i or f"WARC-Refers-To: <urn:page:{first}>" in row.header


def test_table_is_even_and_moves_little():
    shards = [f"s{i}" for i in range(10)]
    table, fewer = sharding.fill_table(shards, 10_007), sharding.fill_table(shards[:-1], 10_007)
    assert set(Counter(table).values()) <= {1000, 1001}
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 9)
    assert moved < 0.15 * len(table)
    with pytest.raises(ValueError):
        sharding.fill_table(shards, 10_000)


def test_written_shards_hold_all_rows(spark):
    docs = documents(spark, ODD_TEXTS * 20, shard="replaced", other="kept")
    docs = docs.union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    written = sharding.write_shards(docs, ["a", "b", "c"], new_folder(spark, "shards"), size=101)
    assert written.drop("shard").exceptAll(docs.drop("shard")).count() == 0
    assert written.count() == docs.count()
    assert {row.shard for row in written.select("shard").distinct().collect()} == {"a", "b", "c"}


def test_a_stored_step_leaves_no_shuffle_files(spark):
    setting = spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())
    roots = os.environ.get("SPARK_LOCAL_DIRS", setting).split(",")
    shuffled = lambda: {path for root in roots for path in
                        Path(root).glob("blockmgr-*/*/shuffle_*.data")}
    counts = lambda: spark.range(10_000).selectExpr("id % 700 AS key").groupBy("key").count()
    before, kept = shuffled(), spark.conf.get(CLEAN_UP)
    path = new_folder(spark, "counts")
    counts().write.parquet(path)
    plain = shuffled()
    assert plain - before  # so the files are looked for in the right place
    rows = stored(counts(), "counts")
    assert not shuffled() - plain
    assert spark.conf.get(CLEAN_UP) == kept
    assert rows.count() == 700
