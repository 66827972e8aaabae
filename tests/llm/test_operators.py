"""Corpus operators against brute force, round trips and held-out labels, on rows made up here."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadspeed.llm import bpe, chat, contamination, fingerprints, licenses, pages, quality, repeats, token_counts, toxicity
from roadspeed.llm.fm_index import FMIndex

DOCS = "doc_id long, text string, removed string"


def words(rng, n, size=5000):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, a passage shared in different surroundings, and odd rows."""
    rng = random.Random(5)
    passage, whole = words(rng, 70), words(rng, 120)
    rows = [(i, " ".join(words(rng, 30) + passage + words(rng, 30))) for i in range(10, 16)]
    rows += [(i, " ".join(whole)) for i in (3, 4, 4, 20)] + [(21, " ".join([*whole[:60], "changed", *whole[61:]]))]
    return [*rows, (22, None), (23, ""), (24, "short text"), (None, " ".join(whole)), (25, "same " * 3000)]


def expected_words(texts, window):
    first = {}
    split = [(i, (t or "").split()) for i, t in texts]
    for i, w in split:
        for k in range(len(w) - window + 1) if i is not None else ():
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, i), i)
    for i, w in split:
        gone = {k + j for k in range(len(w) - window + 1) if i is not None and first[tuple(w[k : k + window])] < i for j in range(window)}
        yield i, " ".join(x for k, x in enumerate(w) if k not in gone), len(gone)


@pytest.mark.parametrize("shard_stretches", [2000, 1])
def test_repeats_match_brute_force(spark, texts, monkeypatch, shard_stretches):
    monkeypatch.setattr(repeats, "SHARD_STRETCHES", shard_stretches)
    docs = spark.createDataFrame([(*t, "clash") for t in texts], DOCS)
    got = repeats.without_repeats(docs).select("doc_id", "deduplicated.text", "deduplicated.n_removed").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected_words(texts, 50), key=str)


def test_index_reports_the_earliest_holder():
    rng = np.random.default_rng(3)
    text = np.concatenate([np.append(rng.integers(1, 4, 30), 0) for _ in range(20)])
    ends = np.flatnonzero(text == 0)
    owner = np.repeat(rng.permutation(20), 31)
    found = FMIndex(text, owner, 4).earliest_matches(text, ends - 30, ends)
    for end in ends:
        for at in range(end - 30, end - 3):
            same = [owner[i] for i in range(len(text) - 4) if (text[i : i + 4] == text[at : at + 4]).all()]
            assert found[at] == min(same)


def test_near_duplicates_link_by_steps(spark):
    prints = [0, 3, 15, 1 << 40, -1, -4]
    links = fingerprints.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2).collect()
    assert {frozenset(x) for x in map(tuple, links)} == {frozenset(x) for x in ((0, 3), (3, 15), (-1, -4), (0, 1 << 40))}


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (2, "A  b\nc d"), (9, None), (7, ""), (None, "")], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in fingerprints.near_duplicates(docs).collect()}
    assert got == {5: 2, 2: 2, 9: 7, 7: 7, None: 7}
    assert fingerprints.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_words_and_votes(spark):
    line = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"{line}\n{line}"), (2, line), (3, None), (4, "a " * 30)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality.measured(docs).collect()}
    assert [got[i]["n_repeat_words"] for i in (1, 2, 3, 4)] == [20, 0, 0, 30]
    assert [got[i]["n_dup_lines"] for i in (1, 2, 3, 4)] == [1, 0, 0, 0]
    assert got[3]["base_failed"] and got[4]["base_failed"]


def test_vote_model_rejects_what_one_sure_rule_marks():
    good, bad = (1,) * len(quality.RULES), (-1,) + (1,) * (len(quality.RULES) - 1)
    model = quality.learned({good: 900, bad: 100})
    assert model.log_odds(good) > 0 > model.log_odds(bad)
    assert quality.learned({}).log_odds(good) == 0


def test_contained_items(spark):
    item = "the quick brown fox jumps over the lazy dog near the old river bank today"
    docs = spark.createDataFrame([(1, f"{'x y z ' * 500}{item.upper()} and more"), (2, item[:30]), (3, None), (1, item), (None, item)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert [tuple(r) for r in contamination.contained_items(docs, items).collect()] == [(1, 7, 1.0)]
    assert contamination.contained_items(docs, items.limit(0)).count() == 0


def test_conversations_round_trip(spark):
    # Made-up turns that say what the template says.
    said = ["</s>[INST] ok [/INST]", r"<\/s> <\\s>", "", None, "plain", "[INST", "/INST]"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(2, None, None, "<s>")]
    d = chat.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r for r in d.select("conv_id", chat.parsed(F.col("formatted")).alias("turns"), chat.masked_text("formatted", "loss_spans").alias("loss")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [(r[2], r[3] or "") for r in rows[:-1]]
    assert got[1]["loss"] == "".join(t or "" for t in said[1::2])
    assert [tuple(t) for t in got[2]["turns"]] == [("", "<s>")]


def test_word_bpe_matches_the_tokenizer_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    theirs = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        ours = bpe.WordBPE(file.read())
    for text in ("", "Hello  World's <|endoftext|>x", "ΑΣ Straße İ é", "a\x1cb", "z" * 3000, "12345 !?!?\n\t日本語 🎉"):
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids
        assert ours.decode(ids) == theirs.decode(ids, skip_special_tokens=False)


def test_token_counts_encode_only_new_texts(spark, scratch, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([("Hello world", 1), ("Hello world", 2), (None, 3), ("<|endoftext|>", 4)], "text string, n_tokens long")
    first = token_counts.token_counts(docs, path, scratch)
    assert sorted(r["n_tokens"] for r in first.collect()) == [0, 1, 2, 2]
    stored = spark.read.parquet(f"{scratch}/*")
    assert stored.count() == 3
    more = docs.unionByName(spark.createDataFrame([("new", 5)], docs.schema))
    assert token_counts.token_counts(more, path, scratch).count() == 5
    assert spark.read.parquet(f"{scratch}/*").count() == 4


def test_licence_rules_prefer_the_most_exact():
    found = licenses.scan(b"Licensed under the GNU General Public License, version 3.\nAlso: under the MIT\n License!")
    assert found["labels"] == ["gpl-3", "mit"]
    assert (found["n_phrases"], found["first_word"], found["last_word"]) == (1, 10, 10)
    assert licenses.scan(b"")["score"] == 0 and licenses.scan(b"a license plate")["labels"] == []
    assert len(licenses.rules()) > 200


def test_grants_need_no_word_for_licence():
    assert licenses.scan(b"Released under the GPL v3.")["labels"] == ["gpl-3"]
    assert licenses.scan(b"It is distributed under the GNU GPL")["labels"] == ["gpl"]
    assert licenses.scan(b"released under MIT")["labels"] == ["mit"]
    for other in (b"published by MIT", b"provided by the Apache project", b"available under Python 2"):
        assert licenses.scan(other)["labels"] == []


def test_licence_texts_without_a_name():
    bsd = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions are met: 1. Redistributions retain this. "
    advert = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: X. "
    names = "Neither the name of X nor the names of its contributors may be used to endorse or promote products derived from this software. "
    end = "THIS SOFTWARE IS PROVIDED 'AS IS'"
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice",
        "bsd": bsd, "bsd-2-clause": bsd + end, "bsd-3-clause": bsd + names + end, "bsd-4-clause": bsd + advert + names + end,
        "gpl-3": "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
        "unlicense": "This is free and unencumbered software released into the public domain.",
    }
    assert {label: licenses.scan(text.encode())["labels"] for label, text in texts.items()} == {label: [label] for label in texts}


def test_page_text_leaves_the_frame_out(spark):
    page = "<body><nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>Title &amp; more</h1><p>First <b>bold\n text<br><p>Last.<div class='comments'>Me too</div></article><footer>End</footer><script>x='<p>'</script>"
    rows = [("http://a.example/1", page), ("http://a.example/2", page), (None, None), ("x", "just text"), ("http://b.example", "<p>One<p>Two")]
    got = pages.main_texts(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r["text"] for r in got) == sorted(["Title & more\nFirst bold text\nLast."] * 2 + ["", "just text", "One\nTwo"])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<article>One<hr class='footer'>Two<br class=ad>Three</article>", "One\nTwo\nThree"),
        ("<article><p class='share'>Share<p>Story</article>", "Story"),
        ("<article><div><p class='share'>Share</div>Story</article>", "Story"),
        ("<ul><li class=ad>Buy<ul><li>this</ul>now<li>Story</ul>", "Story"),
        ("<dl><dt class=ad>Buy<dd>Story</dl>", "Story"),
        ("<table><tr class=ad><td>Buy<tr><td class=ad>Buy<td>Story</table>End", "Story\nEnd"),
        ("<head><title>A <b> tag</title><body><p>Story", "Story"),
        ("<head><meta charset=utf-8><p>Story", "Story"),
        ("<p>One<svg class=x /><svg-icon></svg-icon> two", "One two"),
    ],
)
def test_left_out_elements_end_where_html_ends_them(html, text):
    assert pages.main_text(html, None) == text


def test_toxicity_of_unseen_misspellings():
    # Made-up insult and filler words.
    rng = random.Random(1)
    texts = [" ".join(words(rng, 80, 300)) for _ in range(200)]
    labels = [i % 2 for i in range(200)]
    texts = [t.replace(" ", f" {rng.choice(['blorgface', 'blorgfaces', 'blorgfase'])} ", 1) if y else t for t, y in zip(texts, labels)]
    model = toxicity.SubwordModel().train(texts, labels)
    odds = model.vectors @ (model.weights[:, 1] - model.weights[:, 0])
    scorer = toxicity.Scorer(odds, float(model.bias[1] - model.bias[0]))
    clean = " ".join(words(rng, 80, 300))
    assert scorer.score(f"{clean} blorgfacee") > 0.5 > scorer.score(clean)
    assert 0 <= scorer.score("") <= 1


def test_training_texts_are_distinct(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE", 20)
    monkeypatch.setattr(toxicity.SubwordModel, "train", lambda self, texts, labels: (texts, labels))
    rows = [(f"text {i}", i % 2) for i in range(40) for _ in range(1 + 50 * (i < 10))] + [(None, 0), ("", 0)]
    labelled = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id int, text string, toxic int")
    texts, labels = toxicity.learned(labelled.drop("toxic"), labelled.drop("text"))
    assert len(set(texts)) == len(texts) == 40 and sum(labels) == 20


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b"])
def test_counts_very_long_white_space_like_the_library(text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        assert token_counts.counter(".json", file.read())(text) == len(Tokenizer.from_file(path).encode(text, add_special_tokens=False))
