"""Token counts that are computed once per distinct text and tokenizer version.

A table of counts is kept under the digests of the text and of the tokenizer
file. A run looks its texts up there, encodes only those it lacks, one copy of
each, and appends their counts, so repeated texts and later runs cost a join.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.bpe import byte_letters

COUNTS = "content binary, n_tokens long"
# How byte-level vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_level(file: dict) -> Callable[[str], int] | None:
    """A faster counter with the same result for plain byte-level files, whose ids follow their merges."""
    import tiktoken

    model, pre = file["model"], file["pre_tokenizer"] or {}
    options = [model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")]
    in_order = all(model["vocab"].get("".join(m.split(" ") if isinstance(m, str) else m)) == 256 + i for i, m in enumerate(model["merges"]))
    plain_special = not any(t[k] for t in file["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
    if file["normalizer"] or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex") or any(options) or not in_order or not plain_special:
        return None
    values = {letter: byte for byte, letter in byte_letters().items()}
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    ranks = {bytes(values[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: len(encoding.encode(text, allowed_special="all"))


@lru_cache(maxsize=2)
def counter(suffix: str, content: bytes) -> Callable[[str], int]:
    """How many tokens a text has by a tokenizer file: ``.json`` or ``.model``."""
    if suffix == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda text: len(pieces.encode(text, num_threads=1))

    @lru_cache(maxsize=1)
    def tokenizer():
        from tokenizers import Tokenizer

        t = Tokenizer.from_str(content.decode())
        t.no_truncation()
        t.no_padding()
        return t

    fast = _byte_level(json.loads(content))

    def count(text: str) -> int:
        if fast:
            try:
                return fast(text)
            except ValueError:
                # Its pattern matcher gives up on very long runs of white space.
                pass
        return len(tokenizer().encode(text, add_special_tokens=False))

    return count


def token_counts(docs: DataFrame, tokenizer_path: str, cache_dir: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, the tokens of each whole text, keeping counts in ``cache_dir`` between runs.

    Texts are compared byte for byte, as any change may change the count; NULL
    counts as empty. No special tokens are added, nothing is cut off or padded.
    A column named ``n_tokens`` is replaced. ``cache_dir`` is a folder all tasks
    share, and is created when missing; its counts are kept per tokenizer.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        tokenizer = file.read()
    suffix = os.path.splitext(tokenizer_path)[1]
    folder = f"{cache_dir}/{hashlib.sha256(tokenizer).hexdigest()}"
    spark.createDataFrame([], COUNTS).write.mode("append").parquet(folder)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(suffix, tokenizer)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["content"], pa.array([tokens(t.as_py()) for t in batch["text"]], pa.int64())], names=["content", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.unhex(F.sha2(text, 256))
    known = spark.read.parquet(folder).select("content")
    misses = docs.select(content.alias("content"), text.alias("text")).join(known, "content", "left_anti").dropDuplicates(["content"])
    misses.mapInArrow(count, COUNTS).write.mode("append").parquet(folder)
    # Two runs at once may both have added a text.
    counts = spark.read.schema(COUNTS).parquet(folder).groupBy("content").agg(F.max("n_tokens").alias("n_tokens")).hint("rebalance")
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "n_tokens"]
    keyed = docs.select(F.struct(*columns).alias("row"), content.alias("content"))
    return keyed.join(counts, "content").select("row.*", "n_tokens")
