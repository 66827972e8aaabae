"""Spelling variants against brute force over all pairs, on words made up here."""

import random

from roadspeed.llm.spelling import spelling_variants, words_of_texts


def near(a, b):
    """Exactly one inserted, deleted or replaced character apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, ratio):
    out = {}
    for w, n in words.items():
        others = sorted((-m, v) for v, m in words.items() if near(v, w))
        form = others[0][1] if others and -others[0][0] >= ratio * n else None
        out[w] = (form, n, len(others), words[form] if form else None)
    for w in words:
        root = w
        while out[root][0]:
            root = out[root][0]
        yield w, (out[w][0], root, *out[w][1:])


def test_variants_of_made_up_words(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(3, 8))): rng.choice([5, 5, 25, 30, 150, 700, 4000]) for _ in range(250)}
    # Long words one edit apart, and a chain of forms.
    words |= {"x" * 100: 9, "x" * 101: 50, "y" + "x" * 100: 50, "chains": 5, "chain": 25, "chainz": 125, "chainzz": 625}
    rows = [(w, n - 4) for w, n in words.items()] + [(w, 4) for w in words] + [("rare", 4), (None, 9), ("no", 99)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n long"), min_length=3)
    rows = {r["word"]: tuple(r[c] for c in ("form", "root", "n", "n_near", "form_n")) for r in found.collect()}
    assert rows == dict(expected(words, 5))


def test_words_of_texts(spark):
    docs = [(1, "Über ÜBER über tie-break 3rd a÷b"), (2, None), (None, "Z"), (3, "")]
    rows = words_of_texts(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    found = sorted((r["doc_id"] or 0, r["word"], r["n"]) for r in rows)
    # Only A to Z change case, so "Über" and "über" stay apart.
    assert found == [(0, "z", 1), (1, "a÷b", 1), (1, "break", 1), (1, "rd", 1), (1, "tie", 1), (1, "Über", 2), (1, "über", 1)]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
