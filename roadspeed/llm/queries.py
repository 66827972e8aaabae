"""The corpus operators applied to the tables of a folder, one function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.llm.bpe import encoded
from roadspeed.llm.chat import formatted_conversations, masked_text, parsed
from roadspeed.llm.contamination import contained_items
from roadspeed.llm.fingerprints import near_duplicates
from roadspeed.llm.licenses import licences
from roadspeed.llm.pages import main_texts
from roadspeed.llm.quality import judged, measured, vote_model
from roadspeed.llm.repeats import without_repeats
from roadspeed.llm.suffix_ranks import without_repeated_strings
from roadspeed.llm.token_counts import token_counts
from roadspeed.llm.toxicity import learned, toxicity
from roadspeed.llm.whitening import whitened
from roadspeed.session import run_dir
from roadspeed.sources.tables import read_table


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words left after removing 50-word passages that earlier documents hold."""
    d = without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return d.select("doc_id", "deduplicated.n_words", "deduplicated.n_removed", F.sha2("deduplicated.text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint over 3-word shingles, and its group at 2 bits' distance."""
    d = near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, radius=2)
    return d.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's word-level BPE ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    d = read_table(spark, tables_dir, "documents").select("doc_id", encoded(F.col("text"), path).alias("encoded"))
    ids = F.array_join(F.col("encoded.ids").cast("array<string>"), " ")
    return d.select("doc_id", F.size("encoded.ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("encoded.text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, cache_dir: str | None = None) -> DataFrame:
    """Every document's size in bytes and byte-level BPE tokens, and whether it exceeds a 512-token context.

    Pass a ``cache_dir`` to keep the counts for later runs.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Measured first, so that no text has to travel to its count.
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", n_bytes, "text")
    d = token_counts(docs, path, cache_dir or run_dir(spark, "token_counts"))
    return d.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence statements in every document."""
    d = read_table(spark, tables_dir, "documents").select("doc_id", licences(F.col("text")).alias("found"))
    labels = lambda c: F.array_join(f"found.{c}", ",")
    return d.select("doc_id", "found.n_words", F.col("found.n_phrases").alias("n_base"), "found.first_word", "found.last_word", labels("phrase_labels").alias("base_labels"), labels("labels").alias("labels"), "found.score")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest the turns and the loss text read back from the result."""
    d = formatted_conversations(turns).select("*", parsed(F.col("formatted")).alias("turns"), masked_text("formatted", "loss_spans").alias("loss"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return d.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures, and whether the rules' votes keep it."""
    folder = run_dir(spark, "quality")
    measured(read_table(spark, tables_dir, "documents")).drop("text").write.parquet(folder)
    texts = spark.read.parquet(folder)
    d = judged(texts, vote_model(texts))
    return d.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least 80 % of a benchmark item's five-word shingles."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page's main text."""
    d = main_texts(read_table(spark, tables_dir, "pages"))
    return d.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that never sees the held-out quarter of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = learned(docs.where(~held_out), labels)
    d = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return d.select("*", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes left after removing all strings of 400 bytes that occur anywhere else."""
    d = without_repeated_strings(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return d.select("doc_id", "deduplicated.n_bytes", "deduplicated.n_removed", "deduplicated.n_spans", F.sha2("deduplicated.bytes", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding's values on the four leading components, one row each."""
    d = whitened(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), components=4)
    d = d.select("vec_id", "n", "deviation", "identity_error", F.explode("whitened").alias("w"))
    return d.select("vec_id", F.col("w.component").cast("int").alias("component"), "n", "deviation", F.col("w.value").alias("whitened"), "w.explained", "identity_error")
