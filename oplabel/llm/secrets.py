"""Finding credentials in text: known shapes, and strings too random to be words.

Assignments (``token = "..."``), access-key ids and long hex runs are found by pattern.  Other candidates are
judged by Shannon entropy in a window that slides over the string, kept per character class from running counts.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oplabel.llm.texts import map_texts, read_documents

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
ASSIGNMENT_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
MIN_VALUE = 12
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
WINDOW = 20
#: Least entropy in bits per character of a window of 20, by the classes of characters that the string draws on.
MIN_ENTROPY = {"hex": 3.0, "lower+digit": 3.4, "upper+digit": 3.4, "mixed": 3.6}
#: Shorter strings must reach this share of the most that their length allows.
MIN_SHARE = 0.9
#: Random-looking strings that are no secrets: dashed uuids, dates and ruled lines, paths, and names made of words.
#: Quantifiers give nothing back where they could, so matching takes time in proportion to the string.
ALLOWED = re.compile(
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[0-9/_=+-]+|/?([a-z]++[0-9]{0,4}+[/_=-]++)++[a-z]*+[0-9]{0,4}+/?"
    r"|([/_=-]*+(?>[A-Z]?[a-z]{2,}+|[A-Z]{2,}+)[0-9]{0,4}+)++[/_=-]*+"
)


def character_class(text: str) -> str | None:
    """The row of ``MIN_ENTROPY`` that judges a string; None for digits alone and for letters of one case, which are words."""
    digits, upper, lower = (re.search(p, text) is not None for p in ("[0-9]", "[A-Z]", "[a-z]"))
    if digits + upper + lower < 2:
        return None
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", text):
        return "hex"
    return "mixed" if upper and lower else "upper+digit" if upper else "lower+digit"


def least_entropy(kind: str, length: int) -> float:
    return MIN_ENTROPY[kind] if length >= WINDOW else MIN_SHARE * math.log2(length)


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """The largest Shannon entropy of any window of the string, in bits per character.

    Entropy is log2(w) - sum(c * log2(c)) / w over the counts c in the window, so moving the window by one place
    changes only two terms of the sum.
    """
    size = min(window, len(text))
    if not size:
        return 0.0
    term = [0.0] + [c * math.log2(c) for c in range(1, size + 1)]
    counts: dict[str, int] = {}
    total, least = 0.0, math.inf
    for i, char in enumerate(text):
        if i >= size:
            gone = text[i - size]
            total += term[counts[gone] - 1] - term[counts[gone]]
            counts[gone] -= 1
        count = counts.get(char, 0)
        total += term[count + 1] - term[count]
        counts[char] = count + 1
        if i >= size - 1:
            least = min(least, total)
    return math.log2(size) - least / size


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret in code points, by start and then by kind."""
    found = [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    lowered = text.lower()
    if any(word in lowered for word in ASSIGNMENT_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_VALUE]
    known = sorted((start, end) for start, _, end in found)
    starts, ends = [start for start, _ in known], list(accumulate((end for _, end in known), max))
    for m in CANDIDATE.finditer(text):
        kind = character_class(m[0])
        before = bisect_left(starts, m.end())
        if kind is None or ALLOWED.fullmatch(m[0]) or (before and ends[before - 1] > m.start()):
            continue
        if highest_entropy(m[0]) >= least_entropy(kind, len(m[0])):
            found.append((m.start(), 3, m.end()))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


SPAN = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
])


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The spans of all secrets of every whole text, one row per input row.

    A null or empty text has none.  Repeated rows are scanned each; other columns are ignored.
    """
    def spans(text: str) -> tuple:
        return ([{"kind": kind, "start": start, "end": end} for start, kind, end in find_secrets(text)],)

    return map_texts(docs, id_column, text_column, spans, [T.StructField("spans", T.ArrayType(SPAN))])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, spans and a digest of the secrets in every document."""
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(read_documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("spans", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
