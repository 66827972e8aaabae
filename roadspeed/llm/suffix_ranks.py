"""Removal of long strings that occur anywhere else, by ranking suffixes at growing lengths.

Prefix doubling gives every position a rank by its first bytes; the ranks at
two positions an offset apart then rank strings of up to twice the length.
Positions whose rank is unique drop out, and ranking stops at the wanted
length. Three things keep the work in proportion to what really repeats:

1. The first ranks cover just over half the length. Of all first ranks within
   a string of full length only the least counts, its anchor. Equal strings
   have equal anchors, so a position is sorted once for about a hundred bytes,
   and anchors that occur once end the matter for all strings around them.
   Neighbouring strings with one anchor form a stretch.
2. Stretches that occur twice as a whole are settled without looking inside.
3. The rest are ranked in blocks of neighbouring strings: first by what all
   strings of a block share, then, where a block is neither unique nor
   repeated as a whole, string by string.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.word_hashes import mixed, range_hashes
from roadspeed.session import run_dir

BLOCK = 16
PIECE_BYTES = 1 << 20
_POSITION_BITS = 24
_BASE = 0x9E3779B97F4A7C15

TEXT = ["text_hash", "n_bytes"]
PLACE = "text_hash long, n_bytes long, anchor long, stretch long, start long, before int, n_strings int, times int"
PASSAGE = "anchor long, stretch long, n long, before int, n_strings int, passage binary"


def lengths(threshold: int) -> tuple[int, int]:
    """The lengths ranked before ``threshold``; each is at most twice the one before."""
    half = threshold // 2 + 1
    return half, max(half, threshold - BLOCK + 1)


def ranks(values: np.ndarray, at: np.ndarray, length: int, threshold: int) -> np.ndarray:
    """Ranks of the strings of ``length`` bytes at ``at``, from pairs of ranks of the length before."""
    half, most = lengths(threshold)
    if length == half:
        return range_hashes(values, at, at + half, _BASE)
    shorter = most if length > most else half
    first, second = ranks(values, at, shorter, threshold), ranks(values, at + length - shorter, shorter, threshold)
    return mixed(first * np.uint64(3) + mixed(second))


def pieces(texts: Iterable[bytes], threshold: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts as ``(text, offset, bytes)`` in lists of about ``PIECE_BYTES``; long texts are cut, losing no string."""
    part, size = [], 0
    for i, text in enumerate(texts):
        for offset in range(0, max(len(text) - threshold + 1, 0), PIECE_BYTES):
            part.append((i, offset, text[offset : offset + PIECE_BYTES + threshold - 1]))
            size += len(part[-1][2])
            if size >= PIECE_BYTES:
                yield part
                part, size = [], 0
    if part:
        yield part


def stretches_of(part: list[tuple[int, int, bytes]], threshold: int) -> dict[str, np.ndarray]:
    """The stretches of one list of pieces: where they start, their anchors and their strings."""
    values = np.frombuffer(b"".join(x[2] for x in part), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    sizes = np.array([len(x[2]) for x in part])
    piece = np.repeat(np.arange(len(part)), sizes)
    half = lengths(threshold)[0]
    at = np.arange(len(values) - half + 1)
    first_ranks = ranks(values, at, half, threshold)
    # The rank above, the position below: the least is the leftmost of equal ranks.
    least = (first_ranks >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | at.astype(np.uint64)
    span, width = threshold - half + 1, 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    anchor = (least & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
    inside = piece[: len(anchor)] == piece[threshold - 1 :]
    change = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | np.diff(inside, prepend=False))
    last = np.append(change[1:], len(anchor)) - 1
    first, last = change[inside[change]], last[inside[change]]
    found = {
        "anchor": first_ranks[anchor[first]],
        "stretch": range_hashes(values, first, last + threshold, _BASE),
        "first": first,
        "before": anchor[first] - first,
        "n_strings": last - first + 1,
    }
    # In a run of one repeated byte every string is a stretch of its own; equal neighbours become one row.
    new = np.ones(len(first), dtype=bool)
    new[1:] = (found["stretch"][1:] != found["stretch"][:-1]) | (np.diff(first) != 1) | (np.diff(piece[first]) != 0)
    kept = np.flatnonzero(new)
    found = {name: x[kept] for name, x in found.items()}
    found["times"] = np.diff(np.append(kept, len(first)))
    found["text"] = np.array([x[0] for x in part])[piece[found["first"]]]
    found["start"] = found.pop("first") - (np.cumsum(sizes) - sizes - [x[1] for x in part])[piece[first[kept]]]
    return found


def _columns(schema: str, values: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    """A batch of whole-number columns by their names and types in ``schema``."""
    names, arrays = [], []
    for name, kind in (c.split() for c in schema.split(", ")):
        x = values[name]
        if isinstance(x, np.ndarray):
            x = pa.array(x.view(np.int64) if x.dtype == np.uint64 else x.astype(np.int32 if kind == "int" else np.int64))
        names.append(name)
        arrays.append(x)
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _places(threshold: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces((x.as_py() for x in batch["text"]), threshold):
                found = stretches_of(part, threshold)
                ids = pa.array(found["text"])
                yield _columns(PLACE, {**found, **{c: batch[c].take(ids) for c in TEXT}})

    return rows


def _passages(threshold: int):
    """Cut the wanted stretches out of their texts."""
    names = ["anchor", "stretch", "n", "before", "n_strings"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            wanted, text = batch["wanted"], batch["text"]
            keys = list(zip(*(batch[c].to_pylist() for c in TEXT), strict=True))
            for i in np.flatnonzero(wanted.is_valid()):
                # Copies of a text come one after another and hold the same stretches.
                if keys[i] == before:
                    continue
                before, own, whole = keys[i], wanted[i].as_py(), text[i].as_py()
                cut = pa.array([whole[x["start"] : x["start"] + x["n_strings"] + threshold - 1] for x in own], pa.binary())
                yield pa.RecordBatch.from_arrays([*(pa.array([x[n] for x in own], t) for n, t in zip(names, types, strict=True)), cut], names=[*names, "passage"])

    return rows


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The passages of a batch as one array of byte values, and where each starts."""
    passages = [x.as_py() for x in batch["passage"]]
    sizes = np.array([len(p) for p in passages], dtype=np.int64)
    return np.frombuffer(b"".join(passages), dtype=np.uint8).astype(np.uint64) + np.uint64(1), np.cumsum(sizes) - sizes


def _counted_up(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes: each member's group, and its number within it from 0."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


BLOCKS = "anchor long, stretch long, n long, first int, last int, rank long, whole long"


def _blocks(threshold: int):
    """Rank each stretch's blocks by what their strings share; ``whole`` names the block with all its strings."""
    length = lengths(threshold)[1]
    size = threshold - length + 1

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values, start = _joined(batch)
            before, n = (batch[c].to_numpy().astype(np.int64) for c in ("before", "n_strings"))
            # Blocks are aligned to the anchor, so equal strings fall into equal blocks.
            lowest = (before - n + 1) // size
            row, block = _counted_up(before // size - lowest + 1)
            shared = before[row] - (block + lowest[row]) * size
            first, last = np.maximum(shared - size + 1, 0), np.minimum(shared, n[row] - 1)
            at = start[row]
            found = {
                "first": first,
                "last": last,
                "rank": ranks(values, at + shared, length, threshold),
                "whole": range_hashes(values, at + first, at + last + threshold, _BASE),
            }
            ids = pa.array(row)
            yield _columns(BLOCKS, {**found, **{c: batch[c].take(ids) for c in ("anchor", "stretch", "n")}})

    return rows


STRINGS = "anchor long, stretch long, n long, at int, rank long"


def _strings(threshold: int):
    """Rank each string of the open blocks at full length."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values, start = _joined(batch)
            opened = batch["opened"]
            blocks = opened.flatten()
            owner = np.repeat(np.arange(batch.num_rows), opened.value_lengths().to_numpy())
            first, last = (blocks.field(c).to_numpy() for c in ("first", "last"))
            block, number = _counted_up(last.astype(np.int64) - first + 1)
            row, at = owner[block], first[block] + number
            ids = pa.array(row)
            rank = ranks(values, start[row] + at, threshold, threshold)
            yield _columns(STRINGS, {"at": at, "rank": rank, **{c: batch[c].take(ids) for c in ("anchor", "stretch", "n")}})

    return rows


def _kept(threshold: int):
    """Take the removed runs of bytes out of each text."""

    def kept(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for text, runs in zip(texts, removed, strict=True):
            data, keep, end, n_removed, n_spans = text.as_py() or b"", [], 0, 0, 0
            reach = -1
            for first, stop in sorted((x["first"], x["last"] + threshold) for x in runs.as_py() or []):
                if first > reach:
                    keep.append(data[end:first])
                    n_spans += 1
                    reach = first
                if stop > reach:
                    n_removed += stop - reach
                    reach = end = stop
            out.append({"bytes": b"".join([*keep, data[end:]]), "n_bytes": len(data), "n_removed": n_removed, "n_spans": n_spans})
        return pa.array(out, pa.struct({"bytes": pa.binary(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64()}))

    return F.arrow_udf(kept, "struct<bytes:binary,n_bytes:long,n_removed:long,n_spans:long>")


def _partly_repeated(passages: DataFrame, threshold: int) -> DataFrame:
    """Which strings of the given stretches occur twice: ``anchor, stretch, runs`` of first and last string."""
    spark = passages.sparkSession
    folder = run_dir(spark, "suffix_ranks")
    blocks = passages.mapInArrow(_blocks(threshold), BLOCKS)
    varied = F.min("whole") != F.max("whole")
    groups = blocks.groupBy("anchor", "rank").agg(F.sum("n").alias("total"), varied.alias("varied")).where("total > 1")
    # A separate exchange for the join lets adaptive execution split a common rank.
    blocks.join(groups.hint("rebalance"), ["anchor", "rank"]).write.parquet(f"{folder}/blocks")
    ranked = spark.read.parquet(f"{folder}/blocks")
    opened = ranked.where("varied").groupBy("anchor", "stretch").agg(F.collect_list(F.struct("first", "last")).alias("opened"))
    passages.join(opened, ["anchor", "stretch"]).mapInArrow(_strings(threshold), STRINGS).write.parquet(f"{folder}/strings")
    strings = spark.read.parquet(f"{folder}/strings")
    twice = strings.groupBy("anchor", "rank").agg(F.sum("n").alias("total")).where("total > 1").select("anchor", "rank")
    single = strings.where("n = 1").join(twice.hint("rebalance"), ["anchor", "rank"])
    runs = ranked.where("not varied and n = 1").select("anchor", "stretch", "first", "last").unionByName(single.select("anchor", "stretch", F.col("at").alias("first"), F.col("at").alias("last")))
    return runs.groupBy("anchor", "stretch").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def without_repeated_strings(docs: DataFrame, threshold: int = 400, text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``threshold`` bytes that also starts anywhere else.

    "Anywhere else" is any other position of any text, the same one included,
    and overlaps count. Matches never cross texts; strings are judged on the
    input, not on what other removals leave. All copies go, the first too.

    Returns the given columns and a struct ``deduplicated`` with ``bytes`` (what
    is left, which can end within a character), ``n_bytes`` before removal,
    ``n_removed`` and ``n_spans`` (maximal removed runs); a column of that name
    is replaced. NULL, empty and short texts lose nothing; NULL counts as empty.
    """
    if threshold < 2:
        raise ValueError("threshold must be at least 2 bytes")
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c != "deduplicated"]
    text = F.col(f"`{text_col}`")
    key = [F.xxhash64(text).alias("text_hash"), F.octet_length(text).cast("long").alias("n_bytes")]
    texts = docs.select(*key, text.cast("binary").alias("text"), F.struct(*[F.col(f"`{c}`") for c in columns if c != text_col]).alias("row"))
    found = docs.where(F.octet_length(text) >= threshold).select(*key, text.cast("binary").alias("text")).mapInArrow(_places(threshold), PLACE)

    anchors = found.groupBy("anchor").agg(F.sum("times").alias("total"), (F.min("stretch") != F.max("stretch")).alias("varied")).where("total > 1")
    folder = run_dir(spark, "suffix_places")
    found.join(anchors.drop("total").hint("rebalance"), "anchor").write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")

    at = F.min(F.struct(*TEXT, "start")).alias("at")
    stretches = places.groupBy("anchor", "stretch", "varied", "before", "n_strings").agg(F.sum("times").alias("n"), at)
    stretches.write.parquet(f"{folder}/stretches")
    stretches = spark.read.parquet(f"{folder}/stretches")
    each = F.struct("anchor", "stretch", "n", "before", "n_strings", "at.start")
    wanted = stretches.where("varied").groupBy("at.text_hash", "at.n_bytes").agg(F.collect_list(each).alias("wanted"))
    # This join and the last one read the same columns, so the texts are exchanged once.
    texts.join(wanted, TEXT, "left").mapInArrow(_passages(threshold), PASSAGE).dropDuplicates(["anchor", "stretch"]).write.parquet(f"{folder}/passages")
    partly = _partly_repeated(spark.read.parquet(f"{folder}/passages"), threshold)

    all_of_it = F.array(F.struct(F.lit(0).alias("first"), (F.col("n_strings") - 1).alias("last")))
    reports = stretches.where("n > 1").select("anchor", "stretch", all_of_it.alias("runs")).unionByName(partly)
    moved = F.transform("runs", lambda r: F.struct((r["first"] + F.col("start")).alias("first"), (r["last"] + F.col("start") + F.col("times") - 1).alias("last")))
    once = places.select(*TEXT, "anchor", "stretch", "start", "times").distinct()
    removed = once.join(reports.hint("rebalance"), ["anchor", "stretch"]).groupBy(*TEXT).agg(F.flatten(F.collect_list(moved)).alias("removed"))
    kept = texts.join(removed, TEXT, "left").select("row", F.col("text"), _kept(threshold)(F.col("text"), F.col("removed")).alias("deduplicated"))
    given = [F.col("text").cast("string").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns]
    return kept.select(*given, "deduplicated")
