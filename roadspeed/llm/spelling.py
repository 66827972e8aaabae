"""Spelling variants of words: pairs one edit apart, found by sorting rotations.

As in a permuterm index, each word gets a mark at its end and is rotated to
every position. Rotate a word so that the character to edit comes last: words
that differ in that character alone then share everything before it, and the
word without the character is exactly that shared part. So one sort brings all
replacements, insertions and deletions at a place together, and a group is
never larger than the alphabet, plus one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.session import run_dir

#: Latin letters once A-Z are in lower case; U+00D7 and U+00F7 lie in the range and count.
WORD = re.compile("[a-zÀ-ÿ]+")
END = "\0"
LONG_KEY = 64


def words_of_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The distinct words of each text: ``id_col``, ``word`` and ``n``, its occurrences there.

    A word is a run of Latin letters, with A-Z in lower case and others as they
    are. NULL and empty texts have none.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                # Lower-casing bytes changes ASCII letters only.
                found = Counter(WORD.findall((text.as_py() or b"").lower().decode()))
                ids = batch["id"].take(pa.array([i] * len(found), pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=[id_col, "word", "n"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(rows, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, word string, n long")


def rotations(words: DataFrame) -> DataFrame:
    """Every word under the text around each place: ``key``, ``word``, ``n``, ``whole`` and ``counts``.

    ``whole`` rows hold all of the word; the others leave out the character at
    the place. Leaving out any of several equal neighbours gives one word, so
    only the last of them ``counts``.
    """
    at = F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("at")
    places = words.select("word", "n", at)
    before = lambda end: F.substring(F.col("word"), F.lit(1), end)
    after = F.substring(F.col("word"), F.col("at") + 1, F.char_length("word"))
    char = lambda i: F.substring(F.col("word"), i, F.lit(1))
    whole = F.struct(F.concat(after, F.lit(END), before(F.col("at"))).alias("key"), F.lit(True).alias("whole"), F.lit(False).alias("counts"))
    without = F.struct(F.concat(after, F.lit(END), before(F.col("at") - 1)).alias("key"), F.lit(False).alias("whole"), (char(F.col("at")) != char(F.col("at") + 1)).alias("counts"))
    both = places.select("word", "n", F.inline(F.when(F.col("at") == 0, F.array(whole)).otherwise(F.array(whole, without))))
    # Long keys would take a word's length squared; their digests group alike.
    return both.withColumn("key", F.when(F.char_length("key") > LONG_KEY, F.sha2("key", 256)).otherwise(F.col("key")))


def neighbours(words: DataFrame) -> DataFrame:
    """Each word with others one edit away: how many (``n_near``), and the most frequent (``form``, ``form_n``).

    ``words`` has distinct ``word`` and ``n``. Of equally frequent neighbours the
    first in code-point order counts. Words without neighbours are not returned.
    """
    group = Window.partitionBy("key")
    ranked = group.orderBy("less", "word")
    everything = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    this = F.struct("less", "word")
    scanned = rotations(words).withColumn("less", -F.col("n")).select(
        "word", "whole", "counts",
        F.row_number().over(ranked).alias("place"),
        F.first(this).over(everything).alias("first"),
        F.nth_value(this, 2).over(everything).alias("second"),
        F.max("whole").over(everything).alias("has_whole"),
        F.sum(F.when(~F.col("whole"), 1).otherwise(0)).over(everything).alias("n_without"),
        F.sum(F.col("counts").cast("int")).over(everything).alias("n_counting"),
    ).where("second is not null")
    near = F.when(F.col("whole"), F.col("n_counting")).otherwise(F.col("n_without") - 1 + (F.col("has_whole") & F.col("counts")).cast("int"))
    best = F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("first"))
    d = scanned.groupBy("word").agg(F.sum(near).alias("n_near"), F.min(best).alias("best"))
    return d.select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; every round doubles the steps taken."""
    spark, folder, i = forms.sparkSession, run_dir(forms.sparkSession, "spelling_roots"), 0
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{folder}/{i}")
    while True:
        steps = spark.read.parquet(f"{folder}/{i}")
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("later")).hint("rebalance")
        moved = steps.join(onward, "root", "left")
        if moved.where("later is not null").isEmpty():
            return steps
        i += 1
        moved.select("word", F.coalesce("later", "root").alias("root")).write.parquet(f"{folder}/{i}")


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group words by the more frequent word that each is a variant of.

    ``words`` has ``word`` and ``n``; rows of one word add up. Words of at least
    ``min_length`` characters and ``min_count`` occurrences take part. Two are
    near if they differ by exactly one inserted, deleted or replaced character.
    A word's ``form`` is its most frequent near word (ties: the first in
    code-point order), if that is at least ``ratio`` times as frequent.

    Returns one row per word: ``word``, ``form`` or NULL, ``root`` (the last form
    that forms lead to; the word itself if it has none), ``n``, ``n_near`` and
    ``form_n``. NULL words are ignored. ``ratio`` must exceed 1, so that forms
    lead to ever more frequent words.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1")
    spark = words.sparkSession
    folder = run_dir(spark, "spelling")
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    counted.write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")
    taken = F.col("form_n") >= ratio * F.col("n")
    near = counted.join(neighbours(counted), "word", "left")
    near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(taken, F.col(c)).alias(c) for c in ("form", "form_n")]).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    roots = _roots(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
