"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes all documents that the stage before it kept and returns those
that it keeps, with the columns of ``documents``. The last one returns token
counts and digests instead. Between stages the documents are written as Parquet
and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import decontamination, line_dedup, simhash, toxicity
from pitwall.llm.components import stored
from pitwall.llm.queries import bpe_digests, bpe_encoded


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.

    The scores are learned from the labelled documents in ``sf_dir``. A document
    without text stays.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.where("toxicity < 0.5 OR coalesce(text, '') = ''").drop("toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line; all documents stay."""
    kept = line_dedup.drop_repeated_lines(docs)
    changed = F.size("dropped_lines") > 0
    return kept.withColumn("n_chars", F.when(changed, F.length("text").cast("long"))
                                       .otherwise(F.col("n_chars"))).drop("dropped_lines")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__row``, a number of its own for each row.

    It follows from the place in the stored files, so it is the same in every read.
    """
    return docs.withColumn("__row", F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id.

    Rows are compared by their texts alone. Of rows that repeat the smallest id, the first
    stays; a row without an id stays where no row of its group has one.
    """
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows, words=4, max_bits=4, doc_id="__row").select(
        F.col("doc_id").alias("__row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("a"), "doc_id", "__row")
    first = (groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id")
             .agg(F.min(order).alias("first")).select("first.__row"))
    return rows.join(first, "__row", "left_semi").drop("__row")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, as a copy or reworded.

    Each row is judged by its own text, whether or not its id is null or repeated.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = numbered(docs)
    found = decontamination.find_passages(rows, benchmark, doc_id="__row")
    return rows.join(found.select(F.col("doc_id").alias("__row")), "__row", "left_anti").drop(
        "__row")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents with byte-level BPE and decode them again.

    The ids are stored in between, so that a task needs one Python process at a time.
    """
    return bpe_digests(stored(bpe_encoded(docs), "token-ids"))


#: Whole texts make large batches, which executors hold twice: in the JVM and in Python.
BATCH_ROWS = 1000

STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``.

    The session then passes rows to Python in batches of at most ``BATCH_ROWS``.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
