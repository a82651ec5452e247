import hashlib
import math
import random
import re
import time
from collections import Counter

from oplabel.llm.secrets import document_secrets, find_secrets, highest_entropy, scan_secrets


def test_entropy_from_running_counts_equals_a_full_count():
    rng = random.Random(5)
    for size in (1, 5, 20, 21, 60):
        text = "".join(rng.choice("abcdef0123XYZ") for _ in range(size))
        windows = [text[i : i + 20] for i in range(max(1, size - 19))]
        full = max(-sum(c / len(w) * math.log2(c / len(w)) for c in Counter(w).values()) for w in windows)
        assert abs(highest_entropy(text) - full) < 1e-9
    assert highest_entropy("") == 0


def test_known_shapes_are_leftmost_and_complete():
    # The credentials here are made up for the test.
    cases = {
        'x token = "f3ef4d6b2755a36d7d9c" y': [("assign", 2, 31), ("hex", 11, 31)],
        "PASSWORD:short API_KEY=abcdefghijkl": [("assign", 15, 35)],
        "password: token=abcdefghijkl": [("assign", 0, 28)],
        "AKIAABCDEFGHIJKLMN and AKIAABCDEFGHIJKLM": [("access", 0, 18)],
        "ſecret=abcdefghijklmno": [],
        "é🙂 0123456789abcdef": [("hex", 3, 19)],
    }
    for text, spans in cases.items():
        assert [(kind, start, end) for start, kind, end in find_secrets(text)] == spans, text


def plain_spans(text):
    """Leftmost matches found by trying every place."""
    out = []
    patterns = [
        (r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 12, re.I | re.A), ("AKIA[A-Z0-9]+", 18, 0), ("[0-9a-f]+", 16, 0),
    ]
    for kind, (pattern, least, flags) in zip(("assign", "access", "hex"), patterns):
        at = 0
        while at < len(text):
            m = re.compile(pattern, flags).match(text, at)
            if m and len(m[m.lastindex or 0]) >= least:
                out.append((m.start(), kind, m.end()))
            at = m.end() if m else at + 1
    return sorted(out, key=lambda span: (span[0], ("assign", "access", "hex").index(span[1])))


def test_counts_and_digests_equal_those_of_a_plain_scan(spark, tmp_path):
    # Texts and credentials are made up for the test.
    rng = random.Random(11)
    pieces = ["token", "API_KEY", "password", "'", '"', " ", ":", "=", " = ", "AKIA", "ABCDEF12345678", "deadbeef", "0123", "xyz", "-", "é🙂", "\n", "."]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randrange(60)))) for i in range(400)] + [(400, None), (400, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    joined = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
    expected = []
    for i, text in rows:
        spans = plain_spans(text or "")
        counts = [sum(kind == k for _, kind, _ in spans) for k in ("assign", "access", "hex")]
        expected.append((i, *counts, hashlib.sha256(joined(spans).encode()).hexdigest()))
    got = document_secrets(spark, str(tmp_path)).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(expected)
    assert all(set(joined(plain_spans(dict(rows)[r.doc_id] or "")).split(",")) - {""} <= set(r.spans.split(",")) for r in got)


def test_time_grows_with_the_text_alone():
    started = time.perf_counter()
    for text in ("a//" * 33_333 + "Z1", "aB" * 50_000, "AB1" * 33_333 + "-x", "Ab" * 50_000 + "/1"):
        find_secrets(text)
    assert time.perf_counter() - started < 4


def test_random_strings_are_found_and_ordinary_ones_are_not():
    # Made up for the test.
    for secret in ("gT7xQ2mZp9Lw4RkB8vNc1yH6", "gT7xQ2mZp9Lw", "gTbxQwmZpkLwfRkBhvNc"):
        assert [k for _, k, _ in find_secrets(f"use {secret} here")] == ["random"]
    for plain in (
        "incomprehensibilities_and_more", "550e8400-E29b-41d4-a716-446655440000", "2024-01-02/2024-02-03",
        "====================", "reports/summary2024/part1", "Donaudampfschifffahrtsgesellschaft",
        "getUser2Name", "JavaScriptObjectNotation", "v2024release",
    ):
        assert find_secrets(plain) == [], plain


def test_every_row_is_scanned(make_documents, odd_rows):
    rows = odd_rows + [(40, "x" * 50_000 + " 0123456789abcdef")]
    got = scan_secrets(make_documents(rows)).collect()
    assert len(got) == len(rows)
    assert [(r.doc_id, r.spans[0].start) for r in got if r.spans] == [(40, 50_001)]
    assert scan_secrets(make_documents([])).collect() == []
