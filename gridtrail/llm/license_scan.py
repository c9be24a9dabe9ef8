"""Find the licences that a text names, and how far they restrict its reuse.

An Aho-Corasick automaton runs over the words of a text, joined by single spaces, and
finds notice phrases and identifier tags wherever their words stand side by side,
whatever punctuation or line ends lie between them.  What follows a tag
(``SPDX-License-Identifier: MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``) is a
licence expression.  The shunting-yard algorithm brings it into postfix order, with
``with`` before ``and`` before ``or``, and it is then evaluated to one degree of
restriction: of a choice the mildest licence counts, of licences that all apply the
strictest, and an exception halves what its licence restricts.

Words are runs of digits, letters and any characters beyond ASCII; only A to Z are
lower-cased.  Null and empty texts have no words and no licences.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrail.llm.corpus import read_documents

# Notice phrases in words, and the licence that each names.
CORE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MORE_PHRASES = {
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by 3": "cc-by",
    "cc by 4": "cc-by",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

# How far a licence restricts reuse, by the longest of these that its label starts with.
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.1, "bsd": 0.1, "isc": 0.1, "zlib": 0.1, "apache": 0.1, "cc-by": 0.1,
    "lgpl": 0.3, "mpl": 0.3, "epl": 0.3,
    "gpl": 0.5, "agpl": 0.6, "cc-by-sa": 0.4,
    "cc-by-nd": 0.8, "cc-by-nc": 0.8, "all-rights-reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.5

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Bytes of a text with A to Z in lower case and all that separates words as a space.
_WORDS_ONLY = bytes(
    c + 32 if 65 <= c < 91 else c if 48 <= c < 58 or 97 <= c < 123 or c >= 128 else 32 for c in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SYMBOL = re.compile(r"[ \t]*(\(|\)|[A-Za-z0-9][A-Za-z0-9.+:-]*)")


def licence_label(identifier: str) -> str:
    """The label of a licence identifier: versions end in their first number, Creative Commons ones have none."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    if name.startswith("cc-by"):
        return re.sub(r"-[0-9].*$", "", name)
    return re.sub(r"\.0$", "", name)


def restriction(label: str) -> float:
    """How far a licence restricts reuse, from 0 (not at all) to 1."""
    known = [start for start in RESTRICTION if label.startswith(start)]
    return RESTRICTION[max(known, key=len)] if known else UNKNOWN_RESTRICTION


def to_postfix(expression: str) -> list[str] | None:
    """The licence expression at the start of a text, operators after their operands.

    It ends where the next symbol can't belong to it, as at the end of a comment.  None if
    there is no whole expression: an operand or a bracket is missing.
    """
    output, waiting = [], []
    at, operand_next = 0, True
    while symbol := _SYMBOL.match(expression, at):
        word = symbol[1]
        operator = word.lower() if word.lower() in PRECEDENCE else None
        if operand_next:
            if operator or word == ")":
                return None
            if word == "(":
                waiting.append(word)
            else:
                output.append(word)
                operand_next = False
        elif operator:
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[operator]:
                output.append(waiting.pop())
            waiting.append(operator)
            operand_next = True
        elif word == ")" and "(" in waiting:
            while (last := waiting.pop()) != "(":
                output.append(last)
        else:
            break
        at = symbol.end()
    if operand_next or "(" in waiting:
        return None
    return output + waiting[::-1]


def evaluate(postfix: list[str]) -> tuple[set[str], float]:
    """The licences of an expression and how far it restricts reuse as a whole."""
    values: list[tuple[set[str], float]] = []
    for symbol in postfix:
        if symbol not in PRECEDENCE:
            label = licence_label(symbol)
            values.append(({label}, restriction(label)))
            continue
        (right, right_value), (left, left_value) = values.pop(), values.pop()
        if symbol == "with":  # the right side names an exception, not a licence
            values.append((left, left_value / 2))
        else:
            stricter = max if symbol == "and" else min
            values.append((left | right, stricter(left_value, right_value)))
    return values[0]


@dataclass
class Scan:
    """What one text says about licences."""

    n_words: int = 0
    n_core: int = 0
    first_word: int | None = None
    last_word: int | None = None
    core_labels: set[str] = field(default_factory=set)
    labels: set[str] = field(default_factory=set)
    expressions: list[str] = field(default_factory=list)
    restriction: float = 0.0


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in {**CORE_PHRASES, **MORE_PHRASES, TAG: None}.items():
        spaced = f" {phrase} "
        automaton.add_word(spaced, (len(spaced) - 1, phrase in CORE_PHRASES, label))
    automaton.make_automaton()
    return automaton


def _tagged(text: str, words: list[int]) -> list[str]:
    """What stands on the line after each tag, whose first words have these numbers."""
    found, passed, spans, size = [], 0, _WORD.finditer(text), len(TAG.split())
    for word in words:
        start = next(islice(spans, word + size - 1 - passed, None)).end()
        passed = word + size
        end = text.find("\n", start)
        found.append(text[start : end if end >= 0 else None].lstrip(" \t:=\"'"))
    return found


def scan_text(text: str | None) -> Scan:
    """Find all notices and licence expressions of a text."""
    if not text:
        return Scan()
    words = text.encode("utf-8", "replace").translate(_WORDS_ONLY).split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    scan, core, tags = Scan(len(words)), [], []
    degrees = [0.0]
    for end, (back, is_core, label) in _automaton().iter(joined):
        if label is None:
            tags.append(end - back)
            continue
        scan.labels.add(label)
        degrees.append(restriction(label))
        if is_core:
            core.append(end - back)
            scan.core_labels.add(label)
    if core:
        scan.n_core = len(core)
        scan.first_word, scan.last_word = (joined.count(" ", 0, place) for place in (min(core), max(core)))
    if tags:
        numbers, before, at = [], 0, 0
        for place in tags:
            before += joined.count(" ", at, place)
            at = place
            numbers.append(before)
        for line in _tagged(text, numbers):
            postfix = to_postfix(line)
            if postfix:
                labels, degree = evaluate(postfix)
                scan.labels |= labels
                degrees.append(degree)
                scan.expressions.append(" ".join(postfix))
    scan.restriction = max(degrees)
    return scan


SCANNED = pa.struct([
    ("n_words", pa.int64()), ("n_core", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("core_labels", pa.string()), ("labels", pa.string()), ("restriction", pa.float64()),
    ("expressions", pa.list_(pa.string())),
])


def scan_licences(text: Column | str) -> Column:
    """A struct of what :func:`scan_text` finds; labels are distinct, sorted and joined by commas.

    ``n_core`` counts the places of the core phrases, ``first_word`` and ``last_word`` are
    the first words (from 0) of the first and last of them, null without any.  ``expressions``
    are the licence expressions after tags, in postfix order.
    """

    def scan(texts: pa.Array) -> pa.Array:
        found = (scan_text(t.as_py()) for t in texts)
        return pa.array(
            [(s.n_words, s.n_core, s.first_word, s.last_word, ",".join(sorted(s.core_labels)),
              ",".join(sorted(s.labels)), s.restriction, s.expressions) for s in found], SCANNED,
        )

    # Not marked deterministic, so that a plan with several uses of the result still computes it once.
    schema = (
        "struct<n_words:long,n_core:long,first_word:long,last_word:long,core_labels:string,labels:string,"
        "restriction:double,expressions:array<string>>"
    )
    return F.arrow_udf(scan, schema).asNondeterministic()(text)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names; ``score`` is how far they restrict its reuse."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    return documents.select("doc_id", scan_licences("text").alias("found")).select(
        "doc_id", "found.n_words", F.col("found.n_core").alias("n_base"), "found.first_word", "found.last_word",
        F.col("found.core_labels").alias("base_labels"), "found.labels", F.col("found.restriction").alias("score"),
        "found.expressions",
    )
