"""Quality filtering by weak supervision: simple rules vote, and their reliability is learned.

Each rule votes to keep (1), to drop (-1), or abstains (0). Expectation
maximisation estimates how often each rule votes each way on good and on bad
texts, without labels. A text stays if it is more likely good than bad, so one
unreliable rule can't reject it alone. The votes of all texts are counted by
pattern first: six rules have 729 patterns at most, whatever the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
RULES = ("symbols", "capitals", "repeats", "lines", "word_length", "shouting")
VOTES = (-1, 0, 1)


def bound(value: Column, use) -> Column:
    """``use`` applied to a value that is computed once for each row."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in ``WINDOW``-word windows that occur more than once in the text."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(places, j + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, s: total + s)

    def places(ordered: Column) -> Column:
        twice = F.transform(ordered, lambda x, i: F.when((F.get(ordered, i - 1)["hash"] == x["hash"]) | (F.get(ordered, i + 1)["hash"] == x["hash"]), x["at"]))
        return bound(F.array_sort(F.filter(twice, lambda p: p.isNotNull())), covered)

    def repeated(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(bound(ordered, places))

    windows = lambda w: bound(F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda i: F.xxhash64(F.slice(w, i, WINDOW))), repeated)
    return bound(words, lambda w: F.when(F.size(w) <= WINDOW, F.lit(0).cast("long")).otherwise(windows(w)))


def measures(text: Column) -> Column:
    """Counts of a whole text that the rules look at, as one struct; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    length = lambda pattern: F.char_length(F.regexp_replace(text, pattern, "")).cast("long")
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("words"),
        length(SPACE).alias("word_chars"),
        length(r"[^#*$%&|<>]").alias("n_symbols"),
        length(r"[^A-ZÀ-ÖØ-Þ]").alias("n_capitals"),
        length(r"[^!]").alias("n_exclamations"),
        bound(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
    )


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures as columns, and ``base_failed``: under 20 words, or over 30 % of them repeated."""
    new = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed"]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in new]).alias("row")
    m = docs.select(row, measures(F.col(text_col)).alias("m")).select("row.*", "m.words.*", "m.word_chars", "m.n_symbols", "m.n_capitals", "m.n_exclamations", "m.lines.*")
    return m.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))


def votes() -> list[Column]:
    """One vote for each of ``RULES``: drop beyond the second limit, keep within the first."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    limits = (
        (share("n_symbols", "n_words"), 0.03, 0.1),
        (share("n_capitals", "word_chars"), 0.1, 0.25),
        (share("n_repeat_words", "n_words"), 0.05, 0.2),
        (share("n_dup_lines", "n_lines"), 0.05, 0.3),
        (F.abs(share("word_chars", "n_words") - 6.5), 3.5, 5.5),
        (share("n_exclamations", "n_words"), 0.05, 0.2),
    )
    return [F.when(value > drop, -1).when(value <= keep, 1).otherwise(0) for value, keep, drop in limits]


@dataclass(frozen=True)
class VoteModel:
    """Log odds that a text is good: a start, and what each vote of each rule adds."""

    start: float
    weights: tuple[dict[int, float], ...]

    def log_odds(self, cast: tuple[int, ...]) -> float:
        return self.start + sum(w[v] for w, v in zip(self.weights, cast, strict=True))

    def good(self) -> Column:
        """The probability that a measured text is good."""
        total = F.lit(self.start)
        for vote, weight in zip(votes(), self.weights, strict=True):
            total += F.when(vote == -1, weight[-1]).when(vote == 1, weight[1]).otherwise(weight[0])
        return 1 / (1 + F.exp(-total))


def learned(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> VoteModel:
    """Expectation maximisation over counted vote patterns; texts with a drop vote start as bad."""
    good = {p: 0.0001 if -1 in p else 0.95 for p in patterns}
    model = VoteModel(0.0, tuple({v: 0.0 for v in VOTES} for _ in RULES))
    for _ in range(rounds if patterns else 0):
        mass = [sum(n * good[p] for p, n in patterns.items()), sum(n * (1 - good[p]) for p, n in patterns.items())]
        weights = []
        for r in range(len(RULES)):
            # A hundredth of a text for each vote keeps unseen votes possible.
            seen = {-1: [0.01, 0.01], 1: [0.01, 0.01]}
            for p, n in patterns.items():
                if p[r]:
                    seen[p[r]][0] += n * good[p]
                    seen[p[r]][1] += n * (1 - good[p])
            a, b = (sum(x[i] for x in seen.values()) for i in (0, 1))
            odds = {v: math.log(x[0] / a) - math.log(x[1] / b) for v, x in seen.items()}
            # A rule is never read against its meaning, and says nothing where it abstains.
            weights.append({-1: min(odds[-1], 0.0), 0: 0.0, 1: max(odds[1], 0.0)})
        model = VoteModel(math.log((mass[0] + 0.01) / (mass[1] + 0.01)), tuple(weights))
        good = {p: 1 / (1 + math.exp(-max(-500.0, min(500.0, model.log_odds(p))))) for p in patterns}
    return model


def vote_model(texts: DataFrame) -> VoteModel:
    """Learn from all measured texts that don't fail the base limits."""
    counts = texts.where("not base_failed").groupBy(*[v.alias(r) for v, r in zip(votes(), RULES, strict=True)]).count()
    return learned({tuple(row[r] for r in RULES): row["count"] for row in counts.collect()})


def judged(texts: DataFrame, model: VoteModel) -> DataFrame:
    """Add ``good``, the probability that a measured text is good, and ``kept``."""
    return texts.withColumn("good", model.good()).withColumn("kept", ~F.col("base_failed") & (F.col("good") >= 0.5))
