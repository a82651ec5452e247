"""Finding licence notices and identifier tags in text.

One Aho-Corasick automaton finds notice phrases and identifier tags in a single pass over the words of a text.
The expression behind a tag (``MIT OR (Apache-2.0 AND GPL-2.0 WITH Classpath-exception-2.0)``) is evaluated by a
shunting-yard parser.
"""

from __future__ import annotations

import functools
import re
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oplabel.llm.texts import map_texts, read_documents

#: Phrases whose places are counted, and the label of each.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices, in words of lower-case letters and digits.
NOTICE_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "public domain": "public-domain",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
#: How freely text under a licence may be reused, from 0 to 1.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "mit": 0.95, "bsd": 0.95, "apache": 0.9, "cc-by": 0.85, "mpl": 0.7,
    "lgpl": 0.6, "cc-by-sa": 0.6, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.2, "reserved": 0.0,
}
UNKNOWN = 0.5

#: Bytes of words stay, with A-Z in lower case; all others part words.  Bytes from 0x80 on belong to non-ASCII letters.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_TAG_AT = re.compile(r"spdx[^0-9a-z\x80-\U0010ffff]+license[^0-9a-z\x80-\U0010ffff]+identifier[\x20\t]*(:?)", re.ASCII | re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
#: Tokens behind a tag, besides line ends and markup.
_TAGGED = re.compile(rf"[\r\n]|</?[A-Za-z][^<>\r\n]*>|{_TOKEN.pattern}")
#: What is an identifier even amid prose: short capitals (ISC) or letters with digits (AFL-3.0).
_SURE_IDENTIFIER = re.compile(r"[A-Z]{2,5}|LicenseRef-.+|(?=.*[0-9])(?=.*[A-Za-z]).+")
_OPERATORS = {"or": 1, "and": 2, "with": 3}


class Terms(NamedTuple):
    """Labels of the licences named, and how freely the whole may be reused."""

    labels: frozenset[str]
    freedom: float


def licence_label(identifier: str) -> str:
    """``GPL-2.0-only`` is ``gpl``: the longest known label that starts the identifier, else the identifier itself."""
    name = identifier.lower()
    known = [label for label in FREEDOM if re.match(rf"{label}(?![a-z])", name)]
    return max(known, key=len) if known else name


def parse_expression(expression: str) -> Terms | None:
    """Evaluate a licence expression; None if it is malformed.

    ``OR`` leaves the choice, so the freer side counts.  ``AND`` binds to both, so the stricter side counts.
    ``WITH`` adds an exception to the licence before it, which grants a little more.
    """
    values: list[Terms] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(Terms(left.labels, min(1.0, left.freedom + 0.1)))
        else:
            pick = max if operator == "or" else min
            values.append(Terms(left.labels | right.labels, pick(left.freedom, right.freedom)))

    operand_next = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if operand_next != (word not in _OPERATORS and token != ")"):
            return None
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                return None
            waiting.pop()
        elif word in _OPERATORS:
            while waiting and _OPERATORS.get(waiting[-1], 0) >= _OPERATORS[word]:
                apply()
            waiting.append(word)
            operand_next = True
        else:
            label = licence_label(token)
            values.append(Terms(frozenset([label]), FREEDOM.get(label, UNKNOWN)))
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def tagged_expression(text: str, start: int, colon: bool) -> Terms | None:
    """Evaluate the longest licence expression right behind a tag; None if there is none.

    Comment ends and prose may follow it on the same line.  There, a word counts as a licence only if the tag's colon
    or an operator in capitals announces it, or if it looks like an identifier: ``MIT and more`` names one licence.
    """
    tokens: list[str] = []
    n_valid, depth, operand_next, announced, sure = 0, 0, True, colon, True
    for found in _TAGGED.finditer(text, start):
        if found[0] in "\r\n":
            break
        token = found[0].rstrip(".:-")
        if found[0][0] == "<" or not (token or tokens):
            continue
        word = token.lower()
        if not token or operand_next != (word not in _OPERATORS and token != ")") or token == ")" and not depth:
            return parse_expression(" ".join(tokens[:n_valid]))
        tokens.append(token)
        if token in "()":
            depth += 1 if token == "(" else -1
        elif word in _OPERATORS:
            operand_next, announced = True, token.isupper()
        else:
            operand_next = False
            sure = sure and (announced or licence_label(token) in FREEDOM or bool(_SURE_IDENTIFIER.fullmatch(token)))
        if sure and not operand_next and not depth:
            n_valid = len(tokens)
        if token != found[0]:
            return parse_expression(" ".join(tokens[:n_valid]))
    # Nothing else stands on the line, so every word of it belongs to the expression.
    return parse_expression(" ".join(tokens)) or parse_expression(" ".join(tokens[:n_valid]))


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICE_PHRASES, TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


class Scan(NamedTuple):
    n_words: int
    n_base: int
    first_word: int | None
    last_word: int | None
    base_labels: list[str]
    labels: list[str]
    score: float


def scan_licences(text: str) -> Scan:
    """Every licence that a text names, and how freely all of them together let it be reused."""
    words = text.encode("utf-8", "replace").translate(_WORD_BYTES).split(b" ")
    words = [word for word in words if word]
    line = f" {b' '.join(words).decode('latin-1')} "
    ends: dict[str, list[int]] = {}
    for end, phrase in _automaton().iter(line):
        ends.setdefault(phrase, []).append(end)
    if not ends:
        return Scan(len(words), 0, None, None, [], [], UNKNOWN)
    base = {phrase: places for phrase, places in ends.items() if phrase in BASE_PHRASES}
    starts = [end - len(phrase) - 1 for phrase, places in base.items() for end in places]
    word_at = lambda start: line.count(" ", 0, start)
    base_labels = {BASE_PHRASES[phrase] for phrase in base}
    notices = [NOTICE_PHRASES[phrase] for phrase in ends if phrase in NOTICE_PHRASES]
    terms = [Terms(frozenset([label]), FREEDOM[label]) for label in {*base_labels, *notices}]
    if TAG in ends:
        # An expression may hold the phrases' words too, but never offers a choice between notices elsewhere.
        terms += [found for m in _TAG_AT.finditer(text) if (found := tagged_expression(text, m.end(), bool(m[1])))]
    labels = base_labels.union(*(found.labels for found in terms))
    score = min((found.freedom for found in terms), default=UNKNOWN)
    first, last = (word_at(min(starts)), word_at(max(starts))) if starts else (None, None)
    return Scan(len(words), len(starts), first, last, sorted(base_labels), sorted(labels), score)


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licences named in every whole text, one row per input row.

    A null or empty text names none; its score, like that of any text without a notice, is 0.5.  Repeated rows are
    scanned each; other columns are ignored.
    """
    names = T.ArrayType(T.StringType())
    types = (T.LongType(), T.LongType(), T.LongType(), T.LongType(), names, names, T.DoubleType())
    fields = [T.StructField(name, kind) for name, kind in zip(Scan._fields, types)]
    return map_texts(docs, id_column, text_column, scan_licences, fields)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase counts, labels and reuse score of every document."""
    found = find_licences(read_documents(spark, tables_dir, "doc_id", "text"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
