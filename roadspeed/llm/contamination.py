"""Benchmark items that documents contain, by MinHash containment search.

Items are partitioned by size, in powers of two. An item's sketch is its
lowest shingle hashes, as many as a document may lack in that partition and
one more. A document that holds enough of the item therefore holds a hash of
its sketch, so the search misses nothing, however long the document. Pairs it
finds are verified by counting whole shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.quality import SPACE, bound
from roadspeed.session import run_dir

#: Sketches up to this many hashes (16 MB) are sent to every task; more are joined by shuffle.
BROADCAST_HASHES = 1_000_000


def words(text: Column) -> Column:
    """The words of a lower-cased text; NULL has none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE), lambda w: w != "")


def shingles(text: Column, size: int | Column, hashed: bool) -> Column:
    """The distinct word shingles of a lower-cased text; a shorter text is one shingle, an empty one has none."""
    one = lambda w, i: F.xxhash64(F.slice(w, i, size)) if hashed else F.array_join(F.slice(w, i, size), " ")
    every = lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(1))), lambda i: one(w, i))
    return F.array_distinct(bound(words(text), lambda w: F.when(F.size(w) > 0, every(w)).otherwise(F.array().cast("array<long>" if hashed else "array<string>"))))


def contained_items(docs: DataFrame, items: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """Pairs of a document and an item of which it holds at least the share ``least`` of distinct shingles.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns ``doc_id``, ``item_id`` and ``containment``, each pair once; NULL ids
    and texts without words are in no pair. An item of fewer words than a
    shingle is one shingle of its own length: it is found where a document says
    these words in a row.
    """
    folder = run_dir(docs.sparkSession, "contamination")
    items = items.where("item_id is not null").select("item_id", "text", F.least(F.size(words(F.col("text"))), F.lit(shingle)).alias("size"))
    # At most one row for each length below a shingle's.
    short = [r["size"] for r in items.where(F.col("size").between(1, shingle - 1)).select("size").distinct().collect()]
    hashed = items.select("item_id", shingles(F.col("text"), shingle, True).alias("hashes")).where("size(hashes) > 0")
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("hashes"))) + 1) - 1
    missing = F.floor(largest * (1 - least) + 1e-9).cast("int")
    hashed.select("item_id", F.explode(F.slice(F.array_sort("hashes"), F.lit(1), missing + 1)).alias("hash")).write.parquet(f"{folder}/sketches")
    sketches = docs.sparkSession.read.parquet(f"{folder}/sketches")
    if sketches.count() <= BROADCAST_HASHES:
        sketches = F.broadcast(sketches)
    every = F.concat(*[shingles(F.col("text"), size, True) for size in (shingle, *short)])
    held = docs.where("doc_id is not null").select("doc_id", F.explode(every).alias("hash"))
    held.join(sketches, "hash").select("doc_id", "item_id").distinct().write.parquet(f"{folder}/candidates")

    candidates = docs.sparkSession.read.parquet(f"{folder}/candidates")
    wanted = items.select("item_id", "size", shingles(F.col("text"), shingle, False).alias("item"))
    pairs = docs.select("doc_id", "text").join(candidates.join(wanted, "item_id"), "doc_id")
    share = F.size(F.array_intersect(shingles(F.col("text"), F.col("size"), False), F.col("item"))) / F.size("item")
    return pairs.select("doc_id", "item_id", share.alias("containment")).where(F.col("containment") >= least).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
