"""Removal of long passages that an earlier document already holds.

An FM-index over the whole corpus can't be searched in one place, so passages
are dealt to shards that hold every copy of what they hold:

1. Each window of words is keyed by its least 8-word hash, its anchor. Equal
   windows have equal anchors. Neighbouring windows with one anchor form a
   stretch, of under two windows' length.
2. Only anchors of two or more documents matter. Their distinct stretches are
   counted before any text moves, so a passage copied a million times is
   indexed once.
3. Each shard indexes the stretches of its anchors, streams them through a
   backward search, and reports which windows an earlier document has.

An anchor with more distinct stretches than a shard should hold (a phrase
quoted everywhere in different surroundings) would gather in one task. The
windows of such stretches are grouped one by one instead, which gives the same
answer with partial sums and any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.fm_index import FMIndex
from roadspeed.llm.word_hashes import chunks, hashed_words, mixed, sequence_hashes
from roadspeed.session import run_dir

ANCHOR_WORDS = 8
SHARD_STRETCHES = 2000
SHARD_WORDS = 400_000
_POSITION_BITS = 28

TEXT = ["text_hash", "n_bytes"]
STRETCH = "document long, text_hash long, n_bytes int, anchor long, stretch long, start int, n_words int"
RUNS = "array<struct<first:int,last:int,document:long>>"


def stretches_of(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows with one anchor: text position, anchor, hash, first word, length."""
    text, words = hashed_words(texts)
    n = len(words) - window + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.uint64, np.uint64, np.int32, np.int32))
    size = min(ANCHOR_WORDS, window)
    at = np.arange(len(words) - size + 1)
    grams = sequence_hashes(words, at, at + size)
    # The hash above, the position below: the least is the leftmost of equal hashes.
    keyed = (grams >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | at.astype(np.uint64)
    span, width = window - size + 1, 1
    while width < span:
        step = min(width, span - width)
        keyed, width = np.minimum(keyed[:-step], keyed[step:]), width + step
    anchor = (keyed[:n] & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
    inside = text[:n] == text[window - 1 :]
    change = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(inside, prepend=False)))
    last = np.append(change[1:], n) - 1
    first, last = change[inside[change]], last[inside[change]]
    text_start = np.searchsorted(text, text[first], side="left")
    return text[first], grams[anchor[first]], sequence_hashes(words, first, last + window), (first - text_start).astype(np.int32), (last - first + window).astype(np.int32)


def _stretch_rows(window: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in chunks(x.as_py() for x in batch["text"]):
                text, *found = stretches_of(texts, window)
                ids = [batch[c].take(pa.array(text + offset)) for c in ("document", *TEXT)]
                yield pa.RecordBatch.from_arrays([*ids, *(pa.array(f.view(np.int64) if f.dtype == np.uint64 else f) for f in found)], names=["document", *TEXT, "anchor", "stretch", "start", "n_words"])

    return rows


def _passages(text_col: str):
    """Cut the wanted stretches out of the documents that hold them first."""
    names = ("anchor", "stretch", "crowded", "document", "passage")
    types = (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary())

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            wanted, documents, rows = batch["wanted"], batch["document"], batch["row"]
            for i in np.flatnonzero(wanted.is_valid()):
                own = [x for x in wanted[i].as_py() if x["document"] == documents[i].as_py()]
                words = rows[i][text_col].as_py().encode().split() if own else []
                out += [x | {"passage": b" ".join(words[x["start"] : x["start"] + x["n_words"]])} for x in own]
            yield pa.RecordBatch.from_arrays([pa.array([x[n] for x in out], t) for n, t in zip(names, types, strict=True)], names=list(names))

    return rows


def _searched(window: int):
    """Index each shard's stretches and report, as runs of window starts, who had them first."""

    def report(shard: list[tuple[int, int, int, list[bytes]]]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        text = np.array([n for *_, words in shard for n in (*(numbers.setdefault(w, len(numbers) + 1) for w in words), 0)])
        ends = np.cumsum([len(words) + 1 for *_, words in shard]) - 1
        first = ends - [len(words) for *_, words in shard]
        owner = np.repeat([x[2] for x in shard], ends - first + 1)
        earliest = FMIndex(text, owner, window).earliest_matches(text, first, ends)
        runs = []
        for a, b in zip(first, ends - window + 1, strict=True):
            cut = np.flatnonzero(np.diff(earliest[a:b])) + 1
            edges = [0, *cut.tolist(), int(b - a)]
            runs.append([{"first": i, "last": j - 1, "document": int(earliest[a + i])} for i, j in zip(edges, edges[1:], strict=False)])
        kind = pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32(), "document": pa.int64()}))
        return pa.RecordBatch.from_arrays([pa.array([x[0] for x in shard]), pa.array([x[1] for x in shard]), pa.array(runs, kind)], names=["anchor", "stretch", "runs"])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches = ((b["anchor"][i].as_py(), b["stretch"][i].as_py(), b["document"][i].as_py(), b["passage"][i].as_py().split()) for b in batches for i in range(b.num_rows))
        shard, size = [], 0
        for _, same in groupby(stretches, key=lambda x: x[0]):
            for x in same:
                shard.append(x)
                size += len(x[3])
            if size >= SHARD_WORDS:
                yield report(shard)
                shard, size = [], 0
        if shard:
            yield report(shard)

    return rows


def _window_by_window(crowded: DataFrame, window: int) -> DataFrame:
    """The same report for anchors too common for one shard, from one partial minimum per window."""
    words = F.split(F.col("passage").cast("string"), " ")
    digests = F.transform(F.array(words), lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - window + 1), lambda i: F.unhex(F.md5(F.array_join(F.slice(w, i, window), " ")))))[0]
    single = crowded.select("anchor", "stretch", "document", F.posexplode(digests).alias("at", "digest"))
    # A separate exchange for the join lets adaptive execution split a common window.
    earliest = single.groupBy("digest").agg(F.min("document").alias("earliest")).hint("rebalance")
    run = F.struct(F.col("at").alias("first"), F.col("at").alias("last"), F.col("earliest").alias("document"))
    return single.join(earliest, "digest").groupBy("anchor", "stretch").agg(F.collect_list(run).alias("runs"))


def _without(text: pa.Array, runs: pa.Array, later_copy: pa.Array, window: pa.Array) -> pa.Array:
    out = []
    for t, r, copy, size in zip(text, runs, later_copy, window, strict=True):
        words, size = (t.as_py() or b"").split(), size.as_py()
        kept = words
        if copy.as_py() and len(words) >= size:
            kept = []
        elif r.is_valid and len(r):
            depth = np.zeros(len(words) + 1, dtype=np.int64)
            for x in r.as_py():
                depth[x["first"]] += 1
                depth[x["last"] + size] -= 1
            kept = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
        out.append({"text": b" ".join(kept), "n_words": len(words), "n_removed": len(words) - len(kept)})
    return pa.array(out, pa.struct({"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}))


def without_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of words that an earlier document also holds.

    A window is ``window`` consecutive words of one text (words are split at
    ASCII white space). "Earlier" means a smaller ``id_col``. Windows are judged
    on the input texts, not on what other removals leave.

    Returns the given columns and a struct ``deduplicated`` with ``text`` (kept
    words joined by one space), ``n_words`` and ``n_removed``; a column of that
    name is replaced. NULL and empty texts give an empty text and zeros. Rows
    with a NULL id keep all words and take none from others. Rows with one id
    never take words from each other.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c != "deduplicated"]
    # One exchange of the texts serves both joins below, so both read the same columns.
    texts = docs.select(
        F.col(id_col).cast("long").alias("document"),
        F.xxhash64(text_col).alias("text_hash"),
        F.octet_length(text_col).alias("n_bytes"),
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
    )
    source = docs.select(F.col(id_col).cast("long").alias("document"), F.xxhash64(text_col).alias("text_hash"), F.octet_length(text_col).alias("n_bytes"), F.col(text_col).cast("binary").alias("text"))
    found = source.where("document is not null and text is not null").mapInArrow(_stretch_rows(window), STRETCH)
    anchors = found.groupBy("anchor").agg(F.min("document").alias("earliest"), F.max("document").alias("latest")).where("earliest < latest")
    # Exact copies of a text have the same stretches: the earliest copy stands for all.
    folder = run_dir(spark, "repeats")
    # The hint after the join keeps the grouping from relying on how the join dealt its rows, which would stop a common anchor from being split.
    repeated = found.join(anchors.select("anchor").hint("rebalance"), "anchor").hint("rebalance")
    repeated.groupBy(*TEXT, "anchor", "stretch", "start", "n_words").agg(F.min("document").alias("document")).write.parquet(folder)
    stretches = spark.read.parquet(folder)

    distinct = stretches.groupBy("anchor", "stretch").agg(F.min(F.struct("document", *TEXT, "start", "n_words")).alias("at"))
    crowded = distinct.groupBy("anchor").agg((F.count("*") > SHARD_STRETCHES).alias("crowded")).hint("rebalance")
    wanted = (
        distinct.join(crowded, "anchor")
        .groupBy(*[F.col(f"at.{c}") for c in TEXT])
        .agg(F.collect_list(F.struct("anchor", "stretch", "crowded", "at.document", "at.start", "at.n_words")).alias("wanted"))
    )
    passages = texts.join(wanted, TEXT, "left").mapInArrow(_passages(text_col), "anchor long, stretch long, crowded boolean, document long, passage binary")
    reports = (
        passages.where("not crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_searched(window), f"anchor long, stretch long, runs {RUNS}")
        .unionByName(_window_by_window(passages.where("crowded"), window))
    )
    earlier = F.transform(
        F.filter("runs", lambda r: r["document"] < F.col("document")),
        lambda r: F.struct((r["first"] + F.col("start")).alias("first"), (r["last"] + F.col("start")).alias("last")),
    )
    removed = (
        stretches.join(reports, ["anchor", "stretch"], "left")
        .groupBy(*TEXT)
        .agg(F.min("document").alias("holder"), F.flatten(F.collect_list(earlier)).alias("removed"))
    )
    without = F.arrow_udf(_without, "struct<text:binary,n_words:long,n_removed:long>")
    later_copy = F.coalesce(F.col("document") > F.col("holder"), F.lit(False))
    known = F.when(F.col("document").isNotNull(), F.col("removed"))
    kept = texts.join(removed, TEXT, "left").select("row", without(F.col("row")[text_col].cast("binary"), known, later_copy, F.lit(window)).alias("kept"))
    return kept.select(*[F.col("row")[c].alias(c) for c in columns], F.struct(F.col("kept.text").cast("string").alias("text"), "kept.n_words", "kept.n_removed").alias("deduplicated"))
