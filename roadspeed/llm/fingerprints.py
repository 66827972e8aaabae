"""Near-duplicate groups from 64-bit SimHash fingerprints.

Fingerprints are compared exactly, tile against tile, with exclusive-or and
bit counts. Two fingerprints at most r bits apart agree in all but r of 8
bytes, so each is dealt to one bucket for every choice of bytes left out, and
only fingerprints in one bucket are compared. Distinct fingerprints in a
bucket differ in r bytes only: with r = 2 there are at most 65,536 of them,
however many documents share a text or nearly so.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadspeed.operators.components import connected_components
from roadspeed.session import run_dir

TILE = 1024
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """The majority bits of the XXH64 hashes of a text's word shingles, as a signed integer."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()][: max(1, len(words) - shingle + 1)]
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def close_pairs(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs at most ``radius`` bits apart, tile pair by tile pair."""
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order].astype(np.int64)
    for i in range(0, len(prints), TILE):
        for j in range(i, len(prints), TILE):
            if ones[j] - ones[min(i + TILE, len(prints)) - 1] > radius:
                break
            near = np.bitwise_count(prints[i : i + TILE, None] ^ prints[None, j : j + TILE]) <= radius
            a, b = np.nonzero(np.triu(near, 1) if i == j else near)
            yield order[a + i], order[b + j]


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links between close fingerprints, without those that join what is joined already."""
    root = list(range(len(prints)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    links = []
    for a, b in close_pairs(prints, radius):
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            if (s := top(x)) != (t := top(y)):
                root[t] = s
                links.append((x, y))
    return links


def _bucket_links(radius: int):
    """Links within each bucket of a partition sorted by bucket."""

    def links(buckets: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.append(np.flatnonzero(np.diff(buckets, prepend=buckets[0] - 1)), len(buckets))
        sizes = np.diff(edges)
        twos = edges[:-1][sizes == 2]
        twos = twos[np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= radius]
        a, b = [prints[twos]], [prints[twos + 1]]
        for first, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2], strict=True):
            own = prints[first : first + size]
            pairs = np.array(spanning_links(own, radius), dtype=np.int64).reshape(-1, 2)
            a.append(own[pairs[:, 0]])
            b.append(own[pairs[:, 1]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, prints = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        for batch in batches:
            buckets = np.concatenate([buckets, batch["bucket"].to_numpy()])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
            if whole:
                yield links(buckets[:whole], prints[:whole])
                buckets, prints = buckets[whole:], prints[whole:]
        if len(buckets):
            yield links(buckets, prints)

    return rows


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``radius`` bits apart."""
    masks = [sum(0xFF << 8 * byte for byte in kept) for kept in combinations(range(8), 8 - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    buckets = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]))
    dealt = prints.select("fingerprint", buckets.alias("bucket")).repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(_bucket_links(radius), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    A fingerprint bit is 1 if it is set in over half the XXH64 hashes of the
    text's ``shingle``-word shingles, repeats included; ASCII letters are
    lower-cased and words split at ASCII white space. A shorter text counts as
    one shingle; a text without words, or NULL, has fingerprint 0 and is linked
    like any other. ``radius`` is 0 to 7.

    Returns ``id_col``, ``fingerprint`` (long) and ``component_id``, the least
    id in the group; ids that are NULL are kept but never name a group.
    """

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", shingle) for t in texts], pa.int64())

    spark = docs.sparkSession
    folder = run_dir(spark, "fingerprints")
    made = F.arrow_udf(fingerprints, "long")(F.col(text_col).cast("binary"))
    docs.select(F.col(id_col).alias("id"), made.alias("fingerprint")).write.parquet(folder)
    by_doc = spark.read.parquet(folder)
    distinct = by_doc.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    linked = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("vertex", "fingerprint")
    named = distinct.join(linked, "fingerprint", "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")).checkpoint()
    least = named.groupBy("component").agg(F.min("first").alias("component_id")).hint("rebalance")
    groups = named.join(least, "component").select("fingerprint", "component_id").hint("rebalance")
    return by_doc.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
