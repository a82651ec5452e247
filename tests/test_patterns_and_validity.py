"""Hand-written cases for the readings of patterns, JSON, uuids and timestamps."""

import datetime as dt
import json
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from oplabel.functions.patterns import java_pattern, literal_prefix, required_literal, uri_matches
from oplabel.operators.catalog import re2_valid
from oplabel.operators.reports import match_histogram_by_method
from oplabel.sources.dump import format_timestamp, valid_json
from oplabel.streaming import jobs as streams
from oplabel.streaming import running_counts
from oplabel.schema import EVENT_COLUMNS, STREAM_SCHEMA

MATCHES = [
    ("^/a[[:alpha:]]+$", "/axy", True), ("^/a[[:^digit:]]$", "/a1", False), ("^/a$", "/a\n", False), ("^/a$", "/a", True),
    ("^/a.b$", "/a\rb", True), ("^/a.b$", "/a\nb", False), ("^/[$]$", "/$", True), (r"^/a\$", "/a$b", True),
    ("^/(?P<pod_name>[a-z]+)$", "/pod", True), ("/{name}/", "/{name}/", True), ("^/a{2}$", "/aa", True), ("(^/a$|^/b$)", "/b", True),
    ("^/[a[]$", "/[", True), ("^/[[b[c]+$", "/[b[c", True), ("^/[a&&b]$", "/&", True), ("^/[a&&b]$", "/a", True),
    (r"^/[\[[:digit:][]+$", "/[7", True), (r"^/\[a[b]$", "/[ab", True),
    (r"^/\p{L}+$", "/abc", True), (r"^/[\p{L}0-9]+$", "/ab1", True), (r"^/a\\1$", "/a\\1", True), (r"\x{2F}a", "/a", True),
    (r"^/\p{Greek}+$", "/αβ", True), (r"^/\P{Greek}+$", "/αβ", False), (r"^/\p{^Greek}+$", "/ab", True), (r"^/\Qa$b\E$", "/a$b", True),
    ("(?i)^/É$", "/é", True), (r"^/a\sb$", "/a\vb", False), (r"^/a\sb$", "/a b", True), (r"^/a\Sb$", "/a\vb", True), (r"^/\v$", "/\n", False),
    (r"^/\v$", "/\v", True), (r"^/[\s]$", "/\v", False), (r"^/[^\S]$", "/ ", True), ("^/[]a]$", "/]", True), ("^/[^]a]$", "/]", False),
]
VALID = [
    ("(?P<pod_name>a)", True), ("[*+]", True), ("a{1000}", True), ("a{1001}", False), (r"a\Z", False), (r"a\z", True),
    ("a*+", False), ("(?=a)", False), ("(a", False), ("[[:alpha:]]+", True), ("{name}", True), (r"\++", True),
    (r"\p{L}", True), (r"[\p{L}]", True), (r"a\\1", True), (r"a\1", False), (r"x\(?=y", True), ("[(?=]", True), ("(?x)a", False), ("(?u)a", False),
    ("(?i)a", True), ("(?is:a)", True), ("(?<!a)b", False), ("(?>a)", False), (r"\x{2F}", True), (r"\Qa++\E", True), ("a{2}+", False),
]
JSON = [
    ('{"a":1}', True), ('{"a":1}]', False), ('{"a":1}] garbage', False), ("1],[2", False), ("1,2", False), ('1,"w":2', False),
    ('"x"', True), ("[1, 2]", True), ("{}", True), ("", False), ('{"a":1}}', False),
    ('{"a":"x\ty"}', False), ('{"a":"x\ny"}', False), ('{"a":\t1}', True), ('{"a":"it\'s","a":2}', True), ("{'a':1}", False), ("['a']", False),
    (r'{"a":"\""}', True), (r'{"a":"\\"}', True), (r'{"a":"\\""}', False), ('{"a":1,"a":2}', True), (r'"\u00e9"', True), (r'"\x"', False),
]


@pytest.mark.parametrize("cases, column", [
    (MATCHES, lambda: uri_matches("b", java_pattern("a"))),
    ([(p, None, v) for p, v in VALID], lambda: re2_valid("a")),
    ([(t, None, v) for t, v in JSON], lambda: valid_json(F.col("a"))),
], ids=["matches", "valid", "json"])
def test_readings(spark, cases, column):
    rows = spark.createDataFrame(cases, "a string, b string, expected boolean").withColumn("got", column())
    assert [r[:2] for r in rows.filter("got is distinct from expected").collect()] == []


def test_timestamps_are_dumped_in_utc_whatever_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            micros = [1793511000000000, 1793514600000000, -1500000, 1772956800120000]
            got = spark.createDataFrame([(m,) for m in micros], "m long").select(format_timestamp(F.timestamp_micros("m"))).collect()
            epoch = dt.datetime(1970, 1, 1)
            expected = [str(epoch + dt.timedelta(microseconds=m)) for m in micros]
            assert [r[0] for r in got] == [(e.rstrip("0") if "." in e else e) + "+00" for e in expected]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def arrival(seq, audit_id, op_id=None, uri="/a", verb="get"):
    values = {"seq": seq, "audit_id": audit_id, "stage": "Panic", "op_id": op_id, "request_uri": uri, "verb": verb}
    return tuple(values.get(c) for c in STREAM_SCHEMA.fieldNames())


@pytest.fixture
def arrivals(spark, tmp_path):
    """Two arrival files; event x comes three times, the smallest seq last."""
    folder = str(tmp_path / "arrivals")
    for rows in ([arrival(5, "x", "five"), arrival(4, "x", "four"), arrival(3, "y")], [arrival(1, "x", "one"), arrival(6, "z")]):
        spark.createDataFrame(rows, STREAM_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_merge_takes_the_smallest_seq_and_a_used_sink_loses_nothing(spark, arrivals, tmp_path):
    log = spark.createDataFrame([arrival(0, "y", "old")], STREAM_SCHEMA).select(*EVENT_COLUMNS)
    for run in ("one", "two"):
        paths = streams.StreamPaths(str(tmp_path / run), str(tmp_path / "sink"))
        merged = streams.merge_stream_into_log(spark, arrivals, log, paths, files_per_batch=1)
        assert sorted((r.audit_id, r.op_id) for r in merged.collect()) == [("x", "one"), ("y", "old"), ("z", None)]


def test_new_checkpoint_appends_and_counts_cover_every_label(spark, arrivals, tmp_path):
    catalog = spark.createDataFrame([("readA", "get", "^/a$")], "id string, method string, regexp string")
    for run in (1, 2):
        paths = streams.StreamPaths(str(tmp_path / f"label{run}"), str(tmp_path / "labelled"))
        assert streams.label_stream(spark, arrivals, catalog, paths, files_per_batch=1).count() == 5 * run
        paths = streams.StreamPaths(str(tmp_path / f"hits{run}"), str(tmp_path / "hits"))
        hits = running_counts.stream_hits_per_operation(spark, arrivals, catalog, paths, files_per_batch=1).collect()
        assert sorted(map(tuple, hits)) == [("five", 1, 1), ("four", 1, 1), ("one", 1, 1), ("readA", 2, 2)]


def test_match_histogram_by_method(spark):
    events = spark.createDataFrame(
        [arrival(1, "a"), arrival(2, "b", verb="list"), arrival(3, "c", verb="create"), arrival(4, "d", verb="odd"), arrival(5, "e", uri="/none")],
        STREAM_SCHEMA,
    ).select(*EVENT_COLUMNS)
    catalog = spark.createDataFrame([("r", "get", "^/a$"), ("s", "get", "/a")], "id string, method string, regexp string")
    got = sorted(map(tuple, match_histogram_by_method(events, catalog).collect()), key=repr)
    assert got == sorted([("get", 2, 1, 0), ("post", 2, 1, 1), (None, 2, 1, 1), ("get", 0, 1, 1)], key=repr)


def test_generated_patterns_match_as_in_re2(spark):
    rng = random.Random(4)
    pieces = [
        "a", "b", "/", ".", "$", "^", "(a|b)", "[ab]", "[^a]", "[a&&b]", "[[:alpha:]]", r"\s", r"\S", r"\d", r"\w", r"\v", r"\.", r"\\", r"\$",
        "*", "+", "?", "{2}", "{1,}", "{", "}", "(?i)", "(?:b", ")", r"\p{L}", r"\p{Greek}", r"\x{61}", r"\Qa.\E", "é", "(?=a)", r"\1", "[]a]", "&", "(?P<n>a)",
    ]
    texts = ["", "a", "ab/", "/a b", "aa", "É", "a.b", "α", "a\nb", "a\vb", "$a", "{a}", "\\a", "]&", "bA"]
    patterns = {"".join(rng.choice(pieces) for _ in range(rng.randrange(1, 6))) for _ in range(700)}
    con, expected = duckdb.connect(), {}
    for pattern in patterns:
        try:
            expected[pattern] = [con.execute("select regexp_matches(?, ?)", [text, pattern]).fetchone()[0] for text in texts]
        except duckdb.Error:
            expected[pattern] = None
    rows = spark.createDataFrame([(p,) for p in patterns], "p string").withColumn("valid", re2_valid("p"))
    valid = {r.p: r.valid for r in rows.collect()}
    assert [(p, valid[p]) for p in patterns if valid[p] != (expected[p] is not None)] == []
    sound = spark.createDataFrame([(p, t) for p in patterns if valid[p] for t in texts], "p string, t string")
    sound = sound.withColumns({"hit": uri_matches("t", java_pattern("p")), "literal": required_literal("p"), "prefix": literal_prefix("p")})
    got = sound.collect()
    assert [(r.p, r.t, r.hit) for r in got if r.hit != expected[r.p][texts.index(r.t)]] == []
    assert [r for r in got if r.hit and not (r.literal in r.t and r.t.startswith(r.prefix))] == []


def test_literals_that_every_match_contains(spark):
    cases = {
        "^/api/v1/[^/]+/pods$": "/pods", "^/api$": "", "/pods/[^/]+/log$": "/pods/", r"v1\.2/x?yz": "v1.2/", "a(bcd)?e": "e", "abc|d": "", "(?i)abc": "", "ab{2}c": "c",
        "ab+c": "ab", "": "", "[abc]+": "", r"\Qabc\E": "", "{name}/x": "{name}/x",
    }
    rows = spark.createDataFrame([(p,) for p in cases], "p string").select("p", required_literal("p")).collect()
    assert dict(map(tuple, rows)) == cases


def test_json_is_judged_as_by_a_strict_parser(spark):
    def strict(text):
        try:
            json.loads(text, parse_constant=lambda name: 1 / 0)
            return True
        except (ValueError, ZeroDivisionError):
            return False

    rng = random.Random(6)
    pieces = ['"', '"a"', "'", "{", "}", "[", "]", ":", ",", "1", "-", ".5", "e3", "true", "null", " ", "\t", "\n", "\\", r'\"', r"\n", "é", '"a":1', "[1]", "01", "NaN", "\x01", "/*x*/"]
    texts = {"".join(rng.choice(pieces) for _ in range(rng.randrange(1, 8))) for _ in range(6000)}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", valid_json(F.col("t")).alias("valid")).collect()
    assert sum(r.valid for r in rows) > 30
    assert [(r.t, r.valid) for r in rows if r.valid != strict(r.t)] == []
