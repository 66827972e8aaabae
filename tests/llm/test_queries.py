"""The corpus queries on small made-up tables, against plain Python."""

import os
import random
import re
from collections import Counter

import pytest

from roadspeed.llm import queries

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(11)
    pieces = [*PHRASES, "# $ |", "a line\na line", "one two three four five six seven eight nine", "é ß", "\n\n", "\x1c", "CC-BY-NC"]
    texts = [" ".join(rng.choice(pieces) for _ in range(rng.randrange(1, 12))) for _ in range(60)]
    return {i: t for i, t in enumerate([*texts, None, "", " \t\n"])}


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in documents.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_quality_counts(spark, documents, tables):
    def counts(text):
        split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
        words, lines = split(text), [x for x in text.split("\n") if split(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed

    rows = queries.document_quality(spark, tables).collect()
    assert {r["doc_id"]: tuple(r)[1:7] for r in rows} == {i: counts(t or "") for i, t in documents.items()}
    assert not any(r["kept"] for r in rows if r["base_failed"])


def test_licence_phrases(spark, documents, tables):
    def found(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        return len(words), len(places), ",".join(sorted({p[1] for p in places}))

    rows = queries.document_licences(spark, tables).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_base"], r["base_labels"]) for r in rows} == {i: found(t or "") for i, t in documents.items()}
    assert all(set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in rows)


def test_token_counts_leave_texts_where_they_are(spark, documents, tables, capsys):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    d = queries.document_token_counts(spark, tables)
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in documents.items()}
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in d.collect()} == want

    # The join of documents and counts reads ids, sizes and digests, never a text or a row that holds one.
    capsys.readouterr()
    d.explain("formatted")
    joined = re.search(r"Project\s+Output \[4\].*\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)[1]
    names = {c.removeprefix("_extract_") for c in re.findall(r"(\w+)#\d+", joined)}
    assert names == {"doc_id", "n_bytes", "content", "n_tokens"}
