"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    archive,
    byte_bpe,
    decontamination,
    infilling,
    languages,
    line_labels,
    passages,
    resampling,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from pitwall.llm.batches import append_columns
from pitwall.llm.components import stored
from pitwall.session import new_folder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> bytes:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _crc32(ids: np.ndarray) -> tuple[int]:
    return (zlib.crc32(ids.astype("<u4").tobytes()),)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint all documents and group those within four bits."""
    groups = simhash.near_duplicates(_table(spark, sf_dir, "documents"), words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_files_read_back(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, then list what the files hold."""
    folder = new_folder(spark, "token-files")
    manifest = token_files.write_token_files(
        _table(spark, sf_dir, "documents"), folder, _tokenizer_file("word_bpe_49k.json"),
        end_id=1, by_word=True)
    return token_files.read_token_files(manifest, folder, "ids_crc32 long", _crc32)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    return bpe_digests(bpe_encoded(_table(spark, sf_dir, "documents")))


def bpe_encoded(docs: DataFrame) -> DataFrame:
    """The token count and the packed token ids of each document."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_texts(docs.select("doc_id", "text"), ranks).drop("text")


def bpe_digests(encoded: DataFrame) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of each document."""
    decoded = byte_bpe.decode_tokens(encoded, _tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to 64 shards; list where each one is."""
    shards = [f"shard-{n:03d}" for n in range(64)]
    written = sharding.write_shards(_table(spark, sf_dir, "documents"), shards,
                                    new_folder(spark, "shards"))
    return written.select("doc_id", "shard", F.octet_length("text").alias("text_bytes"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC records, then describe the records read back."""
    folder = new_folder(spark, "archive")
    archive.write_archive(_table(spark, sf_dir, "pages"), folder)
    refers_to = F.regexp_extract(archive.header_value("WARC-Refers-To"), r"page:(-?\d+)>", 1)
    return archive.read_archive(spark, folder).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        archive.base32_sha1(F.col("payload")).alias("payload_digest"),
        archive.header_value("WARC-Type").alias("record_type"),
        refers_to.cast("long").alias("refers_to"))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words, symbols and repeats of all documents and decide which to keep."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    field = line_labels.fit(docs, _table(spark, sf_dir, "labels"))
    return line_labels.judge(docs, field).drop("text")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the languages of all documents; a quarter is held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = languages.fit(docs.where(~held_out))
    found = languages.detect(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents for toxicity; a fifth is held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = _table(spark, sf_dir, "labels").where(~held_out)
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items that documents hold."""
    return decontamination.find_passages(_table(spark, sf_dir, "documents"),
                                         _table(spark, sf_dir, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 13 words that an earlier document holds from all documents."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    kept = passages.drop_repeated_passages(docs, length=13)
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a quarter of the documents, those like the benchmark more often."""
    drawn = resampling.resample(_table(spark, sf_dir, "documents"),
                                _table(spark, sf_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def infilling_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rearrange all documents for filling gaps; digest the new texts and those restored."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    texts = infilling.fill_in_middle(stored(infilling.compress_texts(docs), "text-frames"))

    def digest(part: pa.RecordBatch) -> list:
        digests = [[], []]
        for frames, form in zip(*(part.column(c).to_pylist() for c in ("output_sha256", "form"))):
            for found, pieces in zip(digests, (infilling.read_text(frames),
                                               infilling.restore_text(frames, form))):
                digest = hashlib.sha256()
                for piece in pieces:
                    digest.update(piece)
                found.append(digest.hexdigest())
        return digests

    # The frames are replaced by the digests of what they hold.
    return append_columns(texts.withColumnRenamed("frames", "output_sha256"),
                          "output_sha256 string, restored_sha256 string", digest).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        "output_sha256", "restored_sha256")
