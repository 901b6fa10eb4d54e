"""License scan: exact phrases, and short notices with a bounded number of typos.

A notice that may hold k edits is split into k + 1 parts, one of which any match
must hold unchanged.  An automaton finds those parts, and bounded-error matching
by the ``regex`` library then verifies the place and counts its edits.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lendstar.llm.texts import map_texts

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Sentences by which texts declare a license, as words, with the license's label.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version": "apache",
    "under the terms of the gnu general public license": "gpl",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc",
    "licensed under cc by": "cc",
    "this is free and unencumbered software": "unlicense",
    "all rights reserved": "proprietary",
}
LETTERS_PER_EDIT = 10

# A-Z lowered; ASCII characters other than letters and digits part words.
WORD_BYTES = bytes(x + 32 if 65 <= x <= 90 else x if 48 <= x <= 57 or 97 <= x <= 122 or x >= 128 else 32 for x in range(256))


@cache
def _notices() -> tuple[ahocorasick.Automaton, list[tuple[str, str, int, regex.Pattern]]]:
    """The automaton of parts, each with its notice's number and the characters
    of the notice up to the part's end; and notices with their allowed edits."""
    parts: dict[str, list[tuple[int, int]]] = {}
    notices = []
    for number, (words, label) in enumerate(NOTICES.items()):
        edits = len(words) // LETTERS_PER_EDIT - 1
        notices.append((words, label, edits, regex.compile(rf"(?b)(?<![^ ])(?:{words}){{e<={edits}}}(?![^ ])")))
        cuts = [i * len(words) // (edits + 1) for i in range(edits + 2)]
        for start, end in zip(cuts, cuts[1:]):
            parts.setdefault(words[start:end], []).append((number, end))
    found = ahocorasick.Automaton()
    for part, places in parts.items():
        found.add_word(part, places)
    found.make_automaton()
    return found, notices


def word_starts(plain: str) -> list[int]:
    """Where each word of a text with single spaces starts."""
    return list(accumulate((len(x) + 1 for x in plain.split(" ")[:-1]), initial=0))


def find_notices(plain: str) -> list[tuple[str, int, int, int]]:
    """(label, first word, word after the last, edits) of each notice in a text of
    lower-case words with single spaces.  A notice starts and ends with a word."""
    starts: list[int] = []
    automaton, notices = _notices()
    found, done = {}, {}
    for last, places in automaton.iter(plain):
        for number, end in places:
            words, label, edits, pattern = notices[number]
            start = last + 1 - end
            if start + edits < done.get(number, -1):
                continue  # inside a match found already
            # The window ends with a space or beyond the reach of any match, never just inside a word.
            low, high = max(0, start - edits - 1), start + len(words) + 2 * edits + 2
            match = pattern.search(plain[low:high])
            if match and low + match.end() < min(high, len(plain) + 1) and (match.start() or not low):
                starts = starts or word_starts(plain)
                done[number] = low + match.end()
                first = bisect_right(starts, low + match.start()) - 1
                found[label, first, first + 1 + match[0].count(" ")] = sum(match.fuzzy_counts)
    return sorted((*place, edits) for place, edits in found.items())


def find_phrases(plain: str) -> list[tuple[str, int]]:
    """(label, first word) of every place where a phrase's words follow each other."""
    found, framed, starts = [], f" {plain} ", []
    for phrase, label in PHRASES.items() if "license" in plain else ():
        at = framed.find(f" {phrase} ")
        while at >= 0:
            starts = starts or word_starts(plain)
            found.append((label, bisect_right(starts, at) - 1))
            at = framed.find(f" {phrase} ", at + 1)
    return found


def scan_licenses(documents: DataFrame) -> DataFrame:
    """What each text says of its license; NULL counts as empty.

    Columns: doc_id; n_words; n_base, first_word and last_word: how many phrases
    there are and where the first and last start, from 0; base_labels and labels:
    those of the phrases, and of phrases and notices, sorted and comma-joined;
    score: 1 for a phrase, else the unedited share of the best notice, or 0;
    notices: the spans found.
    """
    span = pa.struct([("label", pa.string()), ("first_word", pa.int32()), ("end_word", pa.int32()), ("edits", pa.int32())])

    def run(texts: list[str]) -> dict[str, pa.Array]:
        rows = []
        for text in texts:
            words = text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
            plain = b" ".join(words).decode("utf-8", "surrogatepass")
            phrases, notices = find_phrases(plain), find_notices(plain)
            places, base = [x[1] for x in phrases], {x[0] for x in phrases}
            score = 1.0 if phrases else max((1 - edits / (10 * (end - first)) for _, first, end, edits in notices), default=0.0)
            rows.append(
                (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
                 ",".join(sorted(base | {x[0] for x in notices})), max(0.0, score), [dict(zip(span.names, x)) for x in notices])
            )
        columns = list(zip(*rows))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]
        return {name: pa.array(x, kind) for name, x, kind in zip(names, columns, kinds)}

    return map_texts(
        documents, "doc_id", "text", run,
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double, "
        "notices array<struct<label: string, first_word: int, end_word: int, edits: int>>",
    )
