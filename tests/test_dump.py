"""COPY text dumps: loading against a plain-Python decoder, and exact round trips."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from oplabel.plans import jobs
from oplabel.schema import CATALOG_COLUMNS, EVENT_COLUMNS, EVENT_KEY, EVENT_NOT_NULL, JSON_COLUMNS, TIMESTAMP_COLUMNS
from oplabel.sources import dump
from oplabel.sources.tables import read_catalog_dump, read_event_dump, read_events
from tests.compare import _norm

ESC = {"t": "\t", "n": "\n", "r": "\r", "b": "\b", "f": "\f", "v": "\v"}
UUID = re.compile(r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$")
TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?([+-])(\d{2})(?::(\d{2}))?$")


def py_field(raw: str):
    """One field decoded by hand; returns (value, bad_escape)."""
    if raw == "\\N":
        return None, False
    out, i, bad = [], 0, False
    while i < len(raw):
        ch = raw[i]
        if ch == "\\" and i + 1 < len(raw):
            nxt = raw[i + 1]
            if nxt == "x" or nxt in "01234567":
                bad = True
            out.append(ESC.get(nxt, nxt))
            i += 2
        else:
            out.append(ch)
            i += 1
    return "".join(out), bad


def py_timestamp(text: str):
    m = TS.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, sign, oh, om = m.groups()
    try:
        micros = int((frac or "0")[:6].ljust(6, "0"))
        off = dt.timedelta(hours=int(oh), minutes=int(om or 0)) * (1 if sign == "+" else -1)
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
        return (local - off).isoformat()
    except ValueError:
        return None


def py_json_ok(text: str) -> bool:
    def no_dup(pairs):
        return dict(pairs)

    try:
        json.loads(text, object_pairs_hook=no_dup)
        return True
    except ValueError:
        return False


def py_load(lines):
    """(accepted rows by key, rejected reasons by line_no) for event dump lines."""
    passing, reasons = {}, {}
    for line_no, line in lines:
        if line == "\\.":
            continue
        raw = line.split("\t")
        if len(raw) != 21:
            reasons[line_no] = "field_count"
            continue
        if "\r" in line:
            reasons[line_no] = "carriage_return"
            continue
        decoded = [py_field(r) for r in raw]
        row = dict(zip(EVENT_COLUMNS, [v for v, _ in decoded]))
        if any(b for _, b in decoded):
            reasons[line_no] = "escape"
        elif any(row[c] is None for c in EVENT_NOT_NULL):
            reasons[line_no] = "not_null"
        elif not UUID.match(row["audit_id"]):
            reasons[line_no] = "uuid"
        elif any(row[c] is not None and py_timestamp(row[c]) is None for c in TIMESTAMP_COLUMNS):
            reasons[line_no] = "timestamp"
        elif any(not py_json_ok(row[c]) for c in JSON_COLUMNS):
            reasons[line_no] = "json"
        else:
            row["audit_id"] = row["audit_id"].lower()
            for c in TIMESTAMP_COLUMNS:
                row[c] = py_timestamp(row[c]) if row[c] is not None else None
            passing[line_no] = tuple(row[c] for c in EVENT_COLUMNS)
    by_key = defaultdict(set)
    for line_no, row in passing.items():
        by_key[(row[0], row[3])].add(row)
    accepted = {}
    for line_no, row in passing.items():
        key = (row[0], row[3])
        if len(by_key[key]) > 1:
            reasons[line_no] = "duplicate_key"
        else:
            accepted[key] = row
    return accepted, reasons


def _rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def test_event_dump_load_matches_python_decoder(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        lines = [(r.line_no, r.line) for r in read_event_dump(spark, folder).collect()]
        accepted, reasons = py_load(lines)
        decoded = dump.decode_dump(read_event_dump(spark, folder), dump.EVENT_DUMP)
        got_reasons = {r.line_no: r.reason for r in dump.rejected_lines(decoded).collect()}
        assert got_reasons == reasons
        got_rows = Counter(tuple(_norm(v) for v in r) for r in dump.accepted_rows(decoded, dump.EVENT_DUMP).collect())
        assert got_rows == Counter(accepted.values())


def test_check_counts_are_consistent_with_rejections(spark, small_dir):
    checks = {(r.rule, r.column_name): r.n_lines for r in jobs.check_audit_dump(spark, small_dir).collect()}
    reasons = Counter(r.reason for r in jobs.rejected_dump_lines(spark, small_dir).collect())
    # Every rejected line breaks its first rule, so each rule counts at least its first-reason lines.
    for rule, n in reasons.items():
        assert sum(v for (r, _), v in checks.items() if r == rule) >= n
    assert checks.get(("duplicate_key", None), 0) == reasons.get("duplicate_key", 0)


def test_audit_log_round_trip(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        events = read_events(spark, folder)
        lines = dump.encode_dump(events, EVENT_COLUMNS, TIMESTAMP_COLUMNS).withColumn(
            "line_no", F.monotonically_increasing_id()
        )
        decoded = dump.decode_dump(lines, dump.EVENT_DUMP)
        assert dump.rejected_lines(decoded).count() == 0
        back = dump.accepted_rows(decoded, dump.EVENT_DUMP)
        assert _rows(back) == _rows(events)


def test_catalog_round_trip_keeps_duplicates(spark, small_dir):
    catalog = jobs.read_catalog(spark, small_dir)
    lines = dump.encode_dump(catalog, CATALOG_COLUMNS).withColumn("line_no", F.monotonically_increasing_id())
    back = dump.accepted_rows(dump.decode_dump(lines, dump.CATALOG_DUMP), dump.CATALOG_DUMP)
    assert _rows(back) == _rows(catalog)


def test_dumps_are_restored_from_text_files(spark, small_dir, tmp_path):
    for read, clone in ((read_event_dump, jobs.clone_audit_log_from_dump), (read_catalog_dump, jobs.clone_catalog_from_dump)):
        path = tmp_path / f"{read.__name__}.tsv"
        lines = [row.line for row in read(spark, small_dir).orderBy("line_no").collect()]
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8", newline="")
        from_text = clone(spark, small_dir, dump_path=str(path)).collect()
        assert from_text and Counter(map(repr, from_text)) == Counter(map(repr, clone(spark, small_dir).collect()))


def test_escapes_and_nulls(spark):
    # Values made up for the test: every escape a dump writes, plus NULL and the empty string.
    values = [("a\\b\tc\nd\re\bf\fg\vh",), ("",), (None,), ("\\N",), ("back\\\\slash",)]
    df = spark.createDataFrame(values, "v string")
    lines = dump.encode_dump(df, ["v"]).collect()
    assert [r.line for r in lines] == [
        "a\\\\b\\tc\\nd\\re\\bf\\fg\\vh", "", "\\N", "\\\\N", "back\\\\\\\\slash",
    ]
    spec = dump.DumpSpec(columns=["v"], not_null=[])
    back = dump.accepted_rows(
        dump.decode_dump(spark.createDataFrame([(i, r.line) for i, r in enumerate(lines)], "line_no long, line string"), spec),
        spec,
    )
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_timestamps_are_parsed_to_utc(spark):
    # Made-up timestamps in the shapes a dump uses, and impossible ones.
    cases = [
        ("2026-03-30 08:56:15.16+02", "2026-03-30T06:56:15.160000"),
        ("2026-03-30 08:56:15-05:30", "2026-03-30T14:26:15"),
        ("2026-02-30 08:56:15+00", None),
        ("2026-03-30 25:00:00+00", None),
        ("2026-03-30T08:56:15+00", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r.p for r in df.select(dump.parse_timestamp(F.col("t")).alias("p")).collect()]
    assert [g.isoformat(timespec="microseconds") if g else None for g in got] == [
        (e + ".000000" if e and "." not in e else e) for _, e in cases
    ]


def test_lines_of_shared_keys_are_found_without_shuffling_rows(spark):
    # Made-up lines: two copies of one row, two rows that differ in which field is NULL, one row alone, two broken lines.
    first, second, third = (f"00000000-0000-0000-0000-00000000000{i}" for i in (1, 2, 3))

    def line(audit_id: str, testrun_id: str = "\\N", op_id: str = "\\N") -> str:
        values = {"audit_id": audit_id, "testrun_id": testrun_id, "op_id": op_id, "user_agent": "\\N", "test_name": "\\N"}
        filler = lambda c: "{}" if c in JSON_COLUMNS else "\\N" if c in TIMESTAMP_COLUMNS else "x"
        return "\t".join(values.get(c, filler(c)) for c in EVENT_COLUMNS)

    lines = [line(first), line(first), line(second, testrun_id="a"), line(second, op_id="a"), line(third), "broken", "broken"]
    stored = dump.decode_lines(spark.createDataFrame(enumerate(lines), "line_no long, line string"), dump.EVENT_DUMP)
    marked = dump.mark_stored_lines(stored.withColumn("row_id", F.col("line_no")), dump.EVENT_DUMP)
    outcomes = {r.line_no: (r.reason, r.repeated) for r in marked.collect()}
    assert outcomes == {
        0: (None, False), 1: (None, True), 2: ("duplicate_key", False), 3: ("duplicate_key", True), 4: (None, False),
        5: ("field_count", False), 6: ("field_count", False),
    }


def test_restoring_a_dump_does_not_shuffle_its_rows(spark, small_dir, tmp_path, monkeypatch):
    """Every core gets a split of the files, so only digests of the rows need to move."""
    path, plans, write = str(tmp_path / "dump"), [], jobs._snapshot
    events = read_events(spark, small_dir)
    files = events.repartition(spark.sparkContext.defaultParallelism)
    dump.write_text(dump.encode_dump(files, EVENT_COLUMNS, TIMESTAMP_COLUMNS), path)

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(jobs, "_snapshot", noted)
    restored = jobs.clone_audit_log(spark, small_dir, dump_path=path)
    assert restored.count() == events.count()
    assert plans and not any("Exchange hashpartitioning" in plan or "RoundRobin" in plan for plan in plans)
