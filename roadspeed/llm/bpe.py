"""Byte-pair encoding of texts with a tokenizer file's vocabulary and merges, and its inverse.

Each word starts as a doubly linked list of byte symbols. A priority queue
holds the rank of every adjacent pair that can merge; the lowest rank, then
the leftmost pair, merges first. Entries whose symbols have changed meanwhile
are skipped. Words repeat, so each task process keeps the ids of recent words.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

KEPT_WORDS = 1 << 18
ENCODED = "struct<ids:array<int>,text:string>"
# Unicode white space, which the tokenizer files' \s means; Python's \s has four control characters more.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
# Control characters at which str.split() cuts, though tokenizers don't.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def _normalizer(step: dict | None) -> Callable[[str], str]:
    kind = step["type"] if step else None
    if kind is None:
        return lambda text: text
    if kind == "Sequence":
        steps = [_normalizer(s) for s in step["normalizers"]]

        def all_steps(text: str) -> str:
            for s in steps:
                text = s(text)
            return text

        return all_steps
    if kind == "NFC":
        return lambda text: unicodedata.normalize("NFC", text)
    if kind == "Lowercase":
        # Letter by letter: str.lower() alone would turn a capital sigma at a word's end into its final form.
        return lambda text: text.replace("Σ", "σ").lower()
    if kind == "Replace" and "Regex" in step["pattern"]:
        pattern = regex.compile(step["pattern"]["Regex"].replace(r"\s", f"[{WHITE_SPACE}]"))
        return lambda text: pattern.sub(step["content"], text)
    raise ValueError(f"unsupported normalizer: {kind}")


class WordBPE(dict):
    """The ids of each run of text without white space, made when first asked for; encodes and decodes whole texts.

    Reads tokenizer files whose words come from one split pattern and whose
    vocabulary marks the end of a word with a suffix.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        file = json.loads(tokenizer_json)
        model = file["model"]
        split, byte_level = file["pre_tokenizer"]["pretokenizers"]
        if file["decoder"] or (split["type"], split["behavior"], split["invert"], byte_level["type"]) != ("Split", "Removed", True, "ByteLevel"):
            raise ValueError("only tokenizers that split words by pattern, without a decoder, are supported")
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.strings = {i: s for s, i in (vocabulary | self.special).items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.normalize = _normalizer(file["normalizer"])
        pattern = split["pattern"]["Regex"].replace(r"[^\s", f"[^{WHITE_SPACE}")
        self.words = regex.compile(pattern).findall
        letters = byte_letters()
        self.inner = [vocabulary[letters[b]] for b in range(256)]
        self.final = [vocabulary[letters[b] + suffix] for b in range(256)]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(self.merges)}
        self.merged_words: dict[str, tuple[int, ...]] = {}

    def __missing__(self, run: str) -> tuple[int, ...]:
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = self[run] = tuple(chain.from_iterable(map(self.word, self.words(self.normalize(run)))))
        return ids

    def word(self, word: str) -> tuple[int, ...]:
        ids = self.merged_words.get(word)
        if ids is None:
            if len(self.merged_words) >= KEPT_WORDS:
                self.merged_words.clear()
            letters = word.encode()
            ids = self.merged_words[word] = self.merged([*map(self.inner.__getitem__, letters[:-1]), self.final[letters[-1]]])
        return ids

    def merged(self, symbols: list[int]) -> tuple[int, ...]:
        """Merge a word's symbols by rank until no pair of neighbours can merge.

        A queue entry is one number, rank times word length plus position.
        """
        rank_of, end = self.ranks.get, len(symbols)
        queue = [rank * end + i for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if (rank := rank_of(pair)) is not None]
        heapify(queue)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        symbols.append(-1)
        while queue:
            rank, left = divmod(heappop(queue), end)
            first, second, new = self.merges[rank]
            right = after[left]
            if symbols[left] != first or symbols[right] != second:
                continue
            symbols[left], symbols[right] = new, -1
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (rank := rank_of((new, symbols[following]))) is not None:
                    heappush(queue, rank * end + left)
            previous = before[left]
            if previous >= 0 and (rank := rank_of((symbols[previous], new))) is not None:
                heappush(queue, rank * end + previous)
        return tuple([s for s in symbols if s >= 0])

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for i, part in enumerate(self.specials.split(text) if self.specials else [text]):
            if i % 2:
                ids.append(self.special[part])
            elif part:
                # No word holds white space, so each run between white space is encoded on its own.
                runs = [part] if SEPARATORS.search(part) else part.split()
                ids.extend(chain.from_iterable(map(self.__getitem__, runs)))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=2)
def loaded(tokenizer_json: str) -> WordBPE:
    return WordBPE(tokenizer_json)


def encoded(text: Column, tokenizer_path: str) -> Column:
    """A struct of each whole text's token ``ids`` and the ``text`` they decode to.

    Strings of special tokens inside a text become those tokens; none are
    added. NULL and empty texts give no ids and an empty text. The tokenizer
    file is read once, here, and travels with the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def encode(texts: pa.Array) -> pa.Array:
        bpe = loaded(tokenizer_json)
        ids = [bpe.encode(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(map(bpe.decode, ids), pa.string())], names=["ids", "text"])

    return F.arrow_udf(encode, ENCODED)(text)
