"""Main texts of made-up web pages."""

import time

import pytest

from roadspeed.llm import pages

#: Page shapes with a story that differs from page to page, and the text expected for it.
SHAPES = {
    "title beside text": ("<div class=title>Title {n}</div><div class=text><p>Story {n}</div>", "Title {n}\nStory {n}"),
    "two sections": ("<section class=a>A long first section {n}</section><section class=b>Short {n}</section>", "A long first section {n}\nShort {n}"),
    "two articles": ("<article><p>First {n}</article><article><p>The longer second {n}</article>", "First {n}\nThe longer second {n}"),
    "notice inside an article": ("<article><p>Story {n}<div class=notice>Mind the step {n}</div><div class=related><a href=/>More {n}</a></div></article>", "Story {n}\nMind the step {n}"),
    "promotion beside numbered articles": ("<div class=box><p>Subscribe to our letter<p>It is free of charge and comes weekly</div><article id=post-{n}><p>Story {n}</article>", "Story {n}"),
    "promotion without articles": ("<div class=box><p>Subscribe to our letter<p>It is free of charge</div><div class=text><p>Story {n}<p>End {n}</div>", "Story {n}\nEnd {n}"),
    "promotion inside the article": ("<article><p>Story {n}<p>Follow us everywhere<p>End {n}</article>", "Story {n}\nEnd {n}"),
}


def texts_of(spark, rows):
    found = pages.main_texts(spark.createDataFrame(rows, "url string, html string, text int, page string"))
    assert found.columns == ["url", "html", "page", "text"]
    return {r["url"]: r["text"] for r in found.collect()}


def test_slots_of_each_site_are_kept_and_its_template_is_not(spark):
    rows = [(f"http://site{s}.example/{n}", f"<body>{html.format(n=n)}</body>", 1, "clash") for s, (html, _) in enumerate(SHAPES.values()) for n in range(12)]
    expected = {f"http://site{s}.example/{n}": text.format(n=n) for s, (_, text) in enumerate(SHAPES.values()) for n in range(12)}
    assert texts_of(spark, rows) == expected


def test_optional_pieces_of_template_are_found(spark):
    """A box on every third page holds the same text wherever it is."""
    box = "<div class=box>Buy the book</div>"
    rows = [(f"http://a.example/{n}", f"<div><p>Story {n}<p>End {n}</div>{box if n % 3 == 0 else ''}", 1, None) for n in range(30)]
    assert texts_of(spark, rows) == {f"http://a.example/{n}": f"Story {n}\nEnd {n}" for n in range(30)}


def test_copies_of_a_page_are_no_template(spark):
    story = "".join(f"<p>Paragraph {k}" for k in range(30))
    near = [(f"http://a.example/{n}", f"<article>{story}<blockquote>Said once</blockquote><p>Seen {n}</article>", 1, None) for n in range(2)]
    same = [(f"http://b.example/{n}", f"<article>{story}</article>", 1, None) for n in range(9)]
    found = texts_of(spark, near + same + same)
    whole = "\n".join(f"Paragraph {k}" for k in range(30))
    assert found == {**{u: f"{whole}\nSaid once\nSeen {n}" for n, (u, *_) in enumerate(near)}, **{u: whole for u, *_ in same}}


def test_odd_and_missing_pages(spark):
    assert texts_of(spark, []) == {}
    assert texts_of(spark, [(None, None, None, None)]) == {None: ""}
    assert texts_of(spark, [("x", "", None, None), ("y", "a < b <i", None, None)]) == {"x": "", "y": "a < b <i"}


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<li>", "<a b='", "<!-- ", "<svg ", "<p><button><div>", "= '<p class="])
def test_broken_pages_take_seconds(piece):
    started = time.monotonic()
    pages.main_text(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - started < 60
