"""The corpus pipeline: from raw documents to token ids, one written table after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.llm.bpe import encoded
from roadspeed.llm.contamination import contained_items
from roadspeed.llm.fingerprints import near_duplicates
from roadspeed.llm.quality import judged, measured, vote_model
from roadspeed.llm.repeats import without_repeats
from roadspeed.session import run_dir
from roadspeed.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the rules' votes reject."""
    folder = run_dir(spark, "quality")
    measured(docs.select(*COLUMNS)).write.parquet(folder)
    texts = spark.read.parquet(folder)
    return judged(texts, vote_model(texts)).where("kept").select(*COLUMNS)


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``doc_id`` for each text, and the given id as ``own_id``.

    An id that only one row has stays. Rows without an id or with a repeated one
    get a hash of their id and text instead, so different texts are judged
    apart, and only equal rows share a key.
    """
    folder = run_dir(docs.sparkSession, "repeated_ids")
    docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("repeated")).write.parquet(folder)
    repeated = docs.sparkSession.read.parquet(folder)
    keyed = docs.select(*COLUMNS).join(repeated, F.col("doc_id") == F.col("repeated"), "left")
    # Without the sign bit, so that most given ids are smaller and their rows count as the earlier ones.
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    key = F.when(F.col("doc_id").isNull() | F.col("repeated").isNotNull(), hashed).otherwise(F.col("doc_id"))
    return keyed.withColumn("own_id", F.col("doc_id")).withColumn("doc_id", key).select(*COLUMNS, "own_id")


def with_own_ids(keyed: DataFrame) -> DataFrame:
    return keyed.withColumn("doc_id", F.col("own_id")).select(*COLUMNS)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, once."""
    keyed = with_keys(docs)
    firsts = near_duplicates(keyed).where("doc_id = component_id").select("doc_id").distinct()
    return with_own_ids(keyed.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out 50-word passages that earlier documents hold; texts without any stay as they are."""
    text = F.when(F.col("deduplicated.n_removed") > 0, F.col("deduplicated.text")).otherwise(F.col("text"))
    d = without_repeats(with_keys(docs)).withColumn("text", text)
    return with_own_ids(d.withColumn("n_chars", F.char_length("text").cast("long")))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    keyed = with_keys(docs)
    found = contained_items(keyed, read_table(spark, sf_dir, "benchmark"))
    return with_own_ids(keyed.join(found.select("doc_id").distinct(), "doc_id", "left_anti"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return docs.select("doc_id", "lang", "source", encoded(F.col("text"), path).alias("encoded")).select("doc_id", "lang", "source", "encoded.ids", F.col("encoded.text").alias("decoded"))


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", simhash_near_dedup),
    ("substring dedup", substring_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("BPE encoding and decoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each to what the one before wrote."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
