"""Licence statements in texts, by ordered signature rules.

Texts are compared as lower-case words joined by spaces, so punctuation and
line breaks never matter. Each rule is a regular expression for one way of
naming one licence, or for a sentence of its text, tried only where its keyword occurs. Detections are taken
by priority, and one inside a stretch that is already taken is dropped: "GNU
General Public License, version 3" isn't also a licence without a version.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
FOUND = "struct<n_words:long,n_phrases:long,first_word:long,last_word:long,phrase_labels:array<string>,labels:array<string>,score:double>"
#: Exact phrases: every place counts, and their labels are always reported.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, keyword, name in words, versions. Names may be followed by "licence".
FAMILIES = (
    ("mit", "mit", "mit", ()),
    ("mit", "expat", "expat", ()),
    ("apache", "apache", "apache(?: software)?", ("1 0", "1 1", "2 0")),
    ("agpl", "affero", "(?:gnu )?affero general public", ("1 0", "3 0")),
    ("agpl", "agpl", "(?:gnu )?agpl", ("1 0", "3 0")),
    ("lgpl", "lesser general", "(?:gnu )?lesser general public", ("2 1", "3 0")),
    ("lgpl", "library general", "(?:gnu )?library general public", ("2 0",)),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ("2 0", "2 1", "3 0")),
    ("gpl", "general public", "(?:gnu )?general public", ("1 0", "2 0", "3 0")),
    ("gpl", "gpl", "(?:gnu )?gpl", ("1 0", "2 0", "3 0")),
    ("gfdl", "documentation", "(?:gnu )?free documentation", ("1 1", "1 2", "1 3")),
    ("mpl", "mozilla", "mozilla public", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", "eclipse public", ("1 0", "2 0")),
    ("eupl", "european union", "european union public", ("1 0", "1 1", "1 2")),
    ("cddl", "common development", "common development and distribution", ("1 0", "1 1")),
    ("artistic", "artistic", "(?:perl )?artistic", ("1 0", "2 0")),
    ("bsd-2-clause", "bsd", "(?:(?:bsd )?2 clause bsd|bsd 2 clause|simplified bsd|freebsd)", ()),
    ("bsd-3-clause", "bsd", "(?:3 clause bsd|bsd 3 clause|new bsd|revised bsd|modified bsd)", ()),
    ("bsd-4-clause", "bsd", "(?:4 clause bsd|bsd 4 clause|original bsd)", ()),
    ("bsd", "bsd", "bsd", ()),
    ("isc", "isc", "isc", ()),
    ("zlib", "zlib", "zlib(?: libpng)?", ()),
    ("bsl", "boost", "boost software", ("1 0",)),
    ("ofl", "open font", "(?:sil )?open font", ("1 0", "1 1")),
    ("odbl", "open database", "(?:odc )?open database", ("1 0",)),
    ("python", "python", "python(?: software foundation)?", ("2 0",)),
    ("postgresql", "postgresql", "postgresql", ()),
    ("unlicense", "unlicense", "unlicense", ()),
    ("wtfpl", "wtfpl", "wtfpl", ("1 0", "2 0")),
    ("cc0", "cc0", "cc0", ("1 0",)),
    ("cc0", "zero", "creative commons zero", ("1 0",)),
)
#: Creative Commons conditions: the label's ending, the letters and the words that state them.
CONDITIONS = (
    ("by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?"),
    ("by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("by-nc", "by nc", "attribution non ?commercial"),
    ("by-nd", "by nd", "attribution no ?deriv(?:ative)?s?"),
    ("by-sa", "by sa", "attribution share ?alike"),
    ("by", "by", "attribution"),
)
GRANT = "(?:licen[sc]ed|released|distributed|available|published|provided|covered|governed) (?:under|by) (?:the )?(?:terms of )?(?:the )?"
BSD = "redistribution and use in source and binary forms with or without modification are permitted"
COPY = "permission is hereby granted free of charge to any person"
ENDORSE = "endorse or promote products derived from this software"
ADVERTISE = "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"


def _until(stops: str) -> str:
    """Up to 300 words, none of which begins one of the ``stops``."""
    return f"(?:(?! (?:{stops})) [^ ]+){{0,300}}"


#: Sentences that licence texts and notices are known by, which often don't name the licence: label, priority, keyword, words.
SENTENCES = (
    ("mit", 92, "free of charge", f"{COPY} obtaining a copy of this software and associated documentation files(?: the software)? to deal in the software without restriction"),
    ("ncsa", 92, "free of charge", f"{COPY} obtaining a copy of this software and associated documentation files(?: the software)? to deal with the software without restriction"),
    ("bsl-1", 92, "free of charge", f"{COPY} or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("ofl", 92, "free of charge", f"{COPY} obtaining a copy of the font software"),
    ("json", 92, "good not evil", "the software shall be used for good not evil"),
    ("bsd", 70, "source and binary forms", BSD),
    ("bsd-2-clause", 92, "source and binary forms", f"{BSD}{_until(f'this software is provided|{ADVERTISE}|{ENDORSE}|the end user documentation|redistributions of any form')} this software is provided"),
    ("bsd-3-clause", 92, "source and binary forms", f"{BSD}{_until(f'this software is provided|{ADVERTISE}|{ENDORSE}|the end user documentation|redistributions of any form')} {ENDORSE}"),
    ("bsd-4-clause", 92, "source and binary forms", f"{BSD}{_until(f'this software is provided|{ADVERTISE}')} {ADVERTISE}"),
    ("apache-1.1", 92, "source and binary forms", f"{BSD}{_until('this software is provided|the end user documentation')} the end user documentation included with the redistribution if any must include the following acknowledge?ment"),
    ("isc", 92, "with or without fee", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("0bsd", 92, "with or without fee", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("hpnd", 92, "is hereby granted", "permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose(?: and| is hereby granted) without fee"),
    ("postgresql", 92, "without a written agreement", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", 92, "held liable", "in no event will the authors? be held liable for any damages arising from the use of this software permission is granted to anyone to use this software for any purpose"),
    ("apache-2", 92, "apache org licenses", "https? www apache org licenses license 2 0"),
    ("apache-2", 92, "use reproduction and distribution", "terms and conditions for use reproduction and distribution 1 definitions license shall mean"),
    ("gpl-1", 92, "free software foundation", "gnu general public license as published by the free software foundation (?:either )?version 1"),
    ("gpl-2", 92, "free software foundation", "gnu general public license as published by the free software foundation (?:either )?version 2"),
    ("gpl-3", 92, "free software foundation", "gnu general public license as published by the free software foundation (?:either )?version 3"),
    ("lgpl-2", 92, "free software foundation", "gnu library general public license as published by the free software foundation (?:either )?version 2"),
    ("lgpl-2.1", 92, "free software foundation", "gnu lesser general public license as published by the free software foundation (?:either )?version 2 1"),
    ("lgpl-3", 92, "free software foundation", "gnu lesser general public license as published by the free software foundation (?:either )?version 3"),
    ("agpl-3", 92, "free software foundation", "gnu affero general public license as published by the free software foundation (?:either )?version 3"),
    ("gpl-2", 92, "take away your freedom", "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license is intended"),
    ("gpl-3", 92, "take away your freedom", "the licenses for most software and other practical works are designed to take away your freedom to share and change the works by contrast the gnu general public license is intended"),
    ("lgpl", 92, "take away your freedom", "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public licenses are intended"),
    ("agpl-3", 92, "take away your freedom", "the licenses for most software and other practical works are designed to take away your freedom to share and change the works by contrast our general public licenses are intended"),
    ("lgpl-3", 92, "incorporates the terms", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("gfdl", 92, "functional and useful document", "the purpose of this license is to make a manual textbook or other functional and useful document free"),
    ("artistic", 92, "under which a package", "the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2", 92, "given free software package", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("unlicense", 92, "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", 92, "you just do what", "you just do what the fuck you want to"),
    ("cc0", 92, "affirmer hereby", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders"),
    ("cc0", 92, "with this deed", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("python", 92, "python software foundation", "this license agreement is between the python software foundation(?: psf)? and the individual or organization"),
    ("beerware", 92, "retain this notice", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("fsfap", 92, "without royalty", "copying and distribution of this file with or without modification are permitted in any medium without royalty provided the copyright notice and this notice are preserved"),
)
#: Labels whose names are also those of their owners, so "published by MIT" isn't a grant, and of software, which always need the word "licence".
OWNERS, SOFTWARE = {"apache", "bsd", "isc", "mit"}, {"postgresql", "python", "zlib"}


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keyword: bytes
    pattern: re.Pattern[bytes]


def _rule(label: str, priority: int, keyword: str, pattern: str) -> Rule:
    return Rule(label, priority, keyword.encode(), re.compile(f"(?<= ){pattern}(?= )".encode()))


@cache
def rules() -> tuple[Rule, ...]:
    """The sentences of licence texts and every way of naming every licence, with and without a version and a grant, most certain first."""
    made = [_rule(label, 95, words, words) for words, label in PHRASES.items()]
    made.append(_rule("public-domain", 70, "public domain", "(?:dedicated to|released into|placed in|in) the public domain"))
    made += [_rule(*sentence) for sentence in SENTENCES]
    named = [(label, key, name, versions, "licen[sc]e") for label, key, name, versions in FAMILIES]
    for ending, letters, words in CONDITIONS:
        versions = ("1 0", "2 0", "2 5", "3 0", "4 0")
        named += [(f"cc-{ending}", "cc by", f"cc {letters}", versions, ""), (f"cc-{ending}", "creative commons", f"creative commons {words}", versions, "")]
    for label, keyword, name, versions, word in named:
        licence, sure = (f"(?: {word})?", f" {word}") if word else ("(?: licen[sc]e)?", "")
        granted = f"{GRANT}{name}{sure if label in SOFTWARE else licence}"
        if label in OWNERS:
            granted = f"(?![a-z]+ by (?:the )?(?:terms of )?(?:the )?{name}(?! licen[sc]e)){granted}"
        for version in versions:
            major, minor = version.split()
            number = f"(?: version| v)? ?v?{major}" + (f"(?: {minor})?" if minor == "0" else f" {minor}")
            full = label if label.startswith("cc") else f"{label}-{major}" + ("" if minor == "0" else f".{minor}")
            made += [_rule(full, 90, keyword, f"{granted}{number}"), _rule(full, 80, keyword, f"{name}{sure}{number}")]
            if not label.startswith("cc"):
                made.append(_rule(full, 100, "spdx", f"spdx license identifier {label.replace('-', ' ')} {major} {minor}(?: only| or later)?"))
        made += [_rule(label, 60, keyword, granted), _rule(label, 50, keyword, f"{name}{sure}"), _rule(label, 85, "spdx", f"spdx license identifier {label.replace('-', ' ')}")]
    return tuple(sorted(made, key=lambda r: -r.priority))


@cache
def rules_by_keyword() -> dict[bytes, tuple[Rule, ...]]:
    return {k: tuple(r for r in rules() if r.keyword == k) for k in dict.fromkeys(r.keyword for r in rules())}


def detections(words: bytes) -> list[tuple[int, int, Rule]]:
    """Start, end and rule of each accepted detection in space-joined words with a space at either end."""
    found = [(*m.span(), r) for keyword, those in rules_by_keyword().items() if keyword in words for r in those for m in r.pattern.finditer(words)]
    taken: list[tuple[int, int, Rule]] = []
    reaching: list[tuple[int, Rule]] = []
    # In order of their starts, only detections that reach past a start can hold the one that begins there.
    for start, end, rule in sorted(found, key=lambda x: (x[0], -x[1], -x[2].priority)):
        reaching = [(b, r) for b, r in reaching if b > start]
        if not any(b >= end and r.priority >= rule.priority for b, r in reaching):
            reaching.append((end, rule))
            taken.append((start, end, rule))
    return taken


def scan(text: bytes) -> dict:
    words = WORDS.findall(text.lower())
    joined = b" " + b" ".join(words) + b" "
    places, phrase_labels = [], set()
    for phrase, label in PHRASES.items():
        if (key := f" {phrase} ".encode()) in joined:
            phrase_labels.add(label)
            before, word, at = 0, 0, joined.find(key)
            while at >= 0:
                word += joined.count(b" ", before, at)
                places.append(word)
                before, at = at, joined.find(key, at + 1)
    taken = detections(joined)
    return {
        "n_words": len(words), "n_phrases": len(places), "first_word": min(places, default=None), "last_word": max(places, default=None),
        "phrase_labels": sorted(phrase_labels), "labels": sorted(phrase_labels | {r.label for *_, r in taken}), "score": max((r.priority for *_, r in taken), default=0) / 100,
    }


def licences(text: Column) -> Column:
    """A struct of what each whole text says about its licence.

    ``n_words``; the number of exact ``PHRASES``, with the word positions of the
    first and last and their labels; all ``labels``; and a ``score`` from 0 (no
    statement) to 1. NULL and empty texts give zeros, NULL positions and no labels.
    """

    def scanned(texts: pa.Array) -> pa.Array:
        kind = pa.struct({"n_words": pa.int64(), "n_phrases": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "phrase_labels": pa.list_(pa.string()), "labels": pa.list_(pa.string()), "score": pa.float64()})
        return pa.array([scan(t.as_py() or b"") for t in texts], kind)

    return F.arrow_udf(scanned, FOUND)(text.cast("binary"))
