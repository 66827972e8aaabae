"""Removal of repeated byte strings against brute force, on texts made up here."""

import random
from collections import Counter

import pytest

from roadspeed.llm.suffix_ranks import without_repeated_strings


def expected(texts, size):
    """Per text: what is left, how many bytes went, and in how many runs."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if seen[d[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield kept, sum(gone), sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))


def made_up_texts(rng, alphabet, n, size):
    """Texts that share passages in different surroundings, with near copies, copies and odd ones."""
    text = lambda k: "".join(rng.choice(alphabet) for _ in range(k))
    passages = [text(rng.randrange(size, 4 * size)) for _ in range(4)]
    texts = [text(rng.randrange(3 * size)) + rng.choice(passages)[rng.randrange(size // 2) :] + text(rng.randrange(3 * size)) for _ in range(n)]
    near = list(texts[0] + passages[0])
    near[len(near) // 2] = "#"
    periodic = text(3) * size
    return [*texts, "".join(near), texts[1], texts[1], None, "", text(size), periodic, periodic[1:], " " * (5 * size), passages[2] * 2]


@pytest.mark.parametrize("size, alphabet", [(2, "abc"), (9, "ab"), (24, "abé"), (40, "abcdefgh "), (400, "abcdefgh ")])
def test_removes_what_brute_force_removes(spark, size, alphabet):
    texts = made_up_texts(random.Random(size), alphabet, 12, size)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, deduplicated string")
    rows = {r["doc_id"]: r["deduplicated"] for r in without_repeated_strings(docs.repartition(3), size).collect()}
    for i, (kept, n_removed, n_spans) in enumerate(expected(texts, size)):
        found = rows[i]
        assert (bytes(found["bytes"]), found["n_removed"], found["n_spans"]) == (kept, n_removed, n_spans), i
        assert found["n_bytes"] == len((texts[i] or "").encode())


def test_long_texts_are_cut_without_loss(spark, monkeypatch):
    from roadspeed.llm import suffix_ranks

    monkeypatch.setattr(suffix_ranks, "PIECE_BYTES", 64)
    texts = [x.encode() for x in made_up_texts(random.Random(1), "abcd", 5, 20) if x]
    strings = lambda parts: sorted(p[k : k + 20] for part in parts for _, _, p in part for k in range(len(p) - 19))
    assert strings(suffix_ranks.pieces(texts, 20)) == sorted(t[k : k + 20] for t in texts for k in range(len(t) - 19))
    for part in suffix_ranks.pieces(texts, 20):
        found = suffix_ranks.stretches_of(part, 20)
        assert (found["n_strings"] * found["times"]).sum() == sum(len(p) - 19 for _, _, p in part)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    d = without_repeated_strings(docs)
    assert d.columns == ["doc_id", "text", "deduplicated"] and d.count() == 0
