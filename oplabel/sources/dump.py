"""PostgreSQL COPY text dumps of the catalog and the audit log.

A dump is a table of ``(line_no, line)`` rows, one per line of the text file.
Loading decodes every line into the declared columns and tests it against
what a restore into the declared schema would refuse.  The result of
``decode_dump`` keeps one row per line with its decoded fields and one boolean
per rule, so the accepted table, the quarantined lines with their first reason
and the per-rule counts all come from the same single pass over the text.

Rules, in the order a rejected line reports them:

* ``field_count``      - not exactly the declared number of fields (an empty line has one);
* ``carriage_return``  - a raw carriage return anywhere in the line;
* ``escape``           - a ``\\x`` hex or an octal escape, which dumps never write;
* ``not_null``         - ``\\N`` in a not-null column;
* ``uuid``             - a uuid column that is not 32 hex digits grouped 8-4-4-4-12;
* ``timestamp``        - a timestamp that is malformed or names no real instant;
* ``json``             - a JSON column holding invalid JSON;
* ``duplicate_key``    - a key whose passing lines differ in content (all of them).

The end-of-data line ``\\.`` is not data and takes part in nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oplabel.functions.copytext import (
    END_OF_DATA,
    copy_escape,
    copy_unescape,
    has_bad_escape,
    is_null_field,
    split_fields,
)
from oplabel.sources.storage import write_snapshot
from oplabel.sources.tables import spread
from oplabel.schema import (
    CATALOG_COLUMNS,
    CATALOG_NOT_NULL,
    EVENT_COLUMNS,
    EVENT_KEY,
    EVENT_NOT_NULL,
    JSON_COLUMNS,
    TIMESTAMP_COLUMNS,
)

RULES = (
    "field_count", "carriage_return", "escape", "not_null", "uuid", "timestamp", "json", "duplicate_key",
)

UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"

# 2026-03-30 08:56:15.16+02, 2026-03-30 08:56:15-05:30: date, time, optional fraction, offset.
TIMESTAMP_TEXT = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})(\.(\d+))?([+-])(\d{2})(:(\d{2}))?\z"


@dataclass(frozen=True)
class DumpSpec:
    """What the lines of one table's dump must hold."""

    columns: Sequence[str]
    not_null: Sequence[str]
    uuid_columns: Sequence[str] = ()
    json_columns: Sequence[str] = ()
    timestamp_columns: Sequence[str] = ()
    key: Sequence[str] = ()
    lower_case: Sequence[str] = field(default_factory=tuple)

    @property
    def n_fields(self) -> int:
        return len(self.columns)


EVENT_DUMP = DumpSpec(
    columns=EVENT_COLUMNS,
    not_null=EVENT_NOT_NULL,
    uuid_columns=("audit_id",),
    json_columns=JSON_COLUMNS,
    timestamp_columns=TIMESTAMP_COLUMNS,
    key=EVENT_KEY,
    lower_case=("audit_id",),
)

CATALOG_DUMP = DumpSpec(columns=CATALOG_COLUMNS, not_null=CATALOG_NOT_NULL)


def valid_json(text: Column) -> Column:
    """True if ``text`` is one complete JSON value.

    The text must be the one element of an array and the one member of an object.
    Trailing garbage, a second value or a stray closing bracket breaks at least
    one of the two.  Spark's parser also takes single-quoted strings and raw
    control characters within strings.  So once escapes and sound strings are
    taken out, no quote may be left.
    """
    element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    member = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    without_strings = F.regexp_replace(F.regexp_replace(text, r"\\[^\x00-\x1F]", "x"), r'"[^"\x00-\x1F]*+"', "0")
    return F.coalesce(element & member, F.lit(False)) & ~without_strings.rlike("[\"']")


def parse_timestamp(text: Column) -> Column:
    """A dump timestamp as an instant, or NULL when it is malformed or names no real instant.

    The text is cut at fixed places (the date and time take 19 characters),
    fractions keep microseconds and further digits are cut off.  ``text``
    should be a column reference: it is used several times.
    """
    rest = F.substring(text, 20, 1 << 20)
    frac = F.regexp_extract(rest, r"^\.(\d+)", 1)
    offset = F.regexp_extract(rest, r"([+-][0-9:]+)$", 1)
    offset = F.when(F.length(offset) == 3, F.concat(offset, F.lit(":00"))).otherwise(offset)
    iso = F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(frac, 1, 6), 6, "0"), offset)
    parsed = F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    return F.when(text.rlike(TIMESTAMP_TEXT), parsed)


def decode_dump(lines: DataFrame, spec: DumpSpec) -> DataFrame:
    """One row per data line, as ``decode_lines`` returns it, also tested against the other lines of its key."""
    decoded = decode_lines(lines, spec)
    return _mark_duplicate_keys(decoded, spec) if spec.key else decoded.withColumn("repeated", F.lit(False))


def decode_lines(lines: DataFrame, spec: DumpSpec) -> DataFrame:
    """One row per data line: ``line_no``, the decoded and typed columns, and a flag per rule that concerns the line alone.

    Flags are independent tests; ``reason`` is the first rule that applies, or
    NULL for an accepted line.  Per-column flags are kept as boolean arrays in
    column order (``__escape``, ``__not_null``, ``__uuid``, ``__timestamp``,
    ``__json``), for the per-column counts of ``check_dump``.

    Decoding runs in steps, each a projection over the previous one, so every
    field is split, unescaped and parsed once even though several tests read it.
    """
    cols = list(spec.columns)
    raw_name = {c: f"__raw_{i}" for i, c in enumerate(cols)}
    dec_name = {c: f"__dec_{i}" for i, c in enumerate(cols)}
    ts_name = {c: f"__ts_{i}" for i, c in enumerate(cols)}

    fields = spread(lines.filter(F.col("line") != F.lit(END_OF_DATA))).select(
        "line_no", "line", split_fields("line").alias("__fields")
    )
    n_ok = F.size("__fields") == spec.n_fields
    split = fields.select(
        "line_no",
        (~n_ok).alias("__field_count"),
        F.col("line").contains("\r").alias("__carriage_return"),
        *[F.when(n_ok, F.col("__fields").getItem(i)).alias(raw_name[c]) for i, c in enumerate(cols)],
    )
    decoded = split.select(
        "*", *[copy_unescape(F.col(raw_name[c])).alias(dec_name[c]) for c in cols]
    )
    parsed = decoded.select(
        "*", *[parse_timestamp(F.col(dec_name[c])).alias(ts_name[c]) for c in spec.timestamp_columns]
    )

    def dec(c: str) -> Column:
        return F.col(dec_name[c])

    escape = [has_bad_escape(F.col(raw_name[c])) for c in cols]
    not_null = [is_null_field(F.col(raw_name[c])) if c in spec.not_null else F.lit(False) for c in cols]
    uuid = [
        (dec(c).isNotNull() & ~dec(c).rlike(UUID_PATTERN)) if c in spec.uuid_columns else F.lit(False)
        for c in cols
    ]
    timestamp = [
        (dec(c).isNotNull() & F.col(ts_name[c]).isNull()) if c in spec.timestamp_columns else F.lit(False)
        for c in cols
    ]
    json = [
        (dec(c).isNotNull() & ~valid_json(dec(c))) if c in spec.json_columns else F.lit(False)
        for c in cols
    ]

    def typed(c: str) -> Column:
        if c in spec.timestamp_columns:
            return F.col(ts_name[c])
        if c in spec.lower_case:
            return F.lower(dec(c))
        return dec(c)

    def guarded(flags: list[Column]) -> Column:
        return F.when(~F.col("__field_count"), F.array(*[F.coalesce(f, F.lit(False)) for f in flags]))

    out = parsed.select(
        "line_no",
        "__field_count",
        "__carriage_return",
        guarded(escape).alias("__escape"),
        guarded(not_null).alias("__not_null"),
        guarded(uuid).alias("__uuid"),
        guarded(timestamp).alias("__timestamp"),
        guarded(json).alias("__json"),
        *[typed(c).alias(c) for c in cols],
    )

    def any_of(name: str) -> Column:
        return F.coalesce(F.exists(name, lambda x: x), F.lit(False))

    first = (
        F.when(F.col("__field_count"), F.lit("field_count"))
        .when(F.col("__carriage_return"), F.lit("carriage_return"))
        .when(any_of("__escape"), F.lit("escape"))
        .when(any_of("__not_null"), F.lit("not_null"))
        .when(any_of("__uuid"), F.lit("uuid"))
        .when(any_of("__timestamp"), F.lit("timestamp"))
        .when(any_of("__json"), F.lit("json"))
    )
    return out.withColumn("reason", first)


def mark_stored_lines(stored: DataFrame, spec: DumpSpec) -> DataFrame:
    """What ``decode_dump`` returns, for lines that ``decode_lines`` decoded and that were stored with a ``row_id``.

    Only digests of keys and rows are shuffled, not the rows.  They tell which lines share a key with others; those
    few are written as a table and looked up by ``row_id``.
    """
    if not spec.key:
        return stored.withColumn("repeated", F.lit(False))
    # Hashes pass over NULLs, so a row's digest also says where they are.
    digest = F.xxhash64(*spec.columns, F.array(*[F.col(c).isNull() for c in spec.columns]))
    passing = stored.filter(F.col("reason").isNull()).select(
        "row_id", "line_no", digest.alias("digest"),
        *[F.xxhash64(F.lit(seed), *spec.key).alias(f"key_{seed}") for seed in (0, 1)],
    )
    per_key = Window.partitionBy("key_0", "key_1")
    marked = passing.select(
        "row_id", (F.min("digest").over(per_key) != F.max("digest").over(per_key)).alias("differs"),
        (F.row_number().over(per_key.orderBy("line_no")) > 1).alias("later"),
    )
    found = write_snapshot(marked.filter("differs or later"), name="lines-of-shared-keys")
    return stored.join(found, "row_id", "left").withColumns({
        "reason": F.when(F.col("differs"), F.lit("duplicate_key")).otherwise(F.col("reason")),
        "repeated": F.coalesce("later", F.lit(False)),
    }).drop("differs", "later")


def _mark_duplicate_keys(decoded: DataFrame, spec: DumpSpec) -> DataFrame:
    """``reason`` becomes ``duplicate_key`` for passing lines whose key holds differing rows.

    A key has differing rows exactly when the smallest and the greatest of its
    passing rows differ, so one windowed min/max per key decides it.  The same
    window marks all but the first of a key's lines as ``repeated``, so rows are
    shuffled once.
    """
    row = F.struct(*[F.col(c) for c in spec.columns])
    passing = F.col("reason").isNull()
    # Rejected lines may share NULL or junk keys; each gets a group of its own so
    # they never pile up in one task.
    own = F.concat(F.lit("#"), F.col("line_no").cast("string"))
    per_key = Window.partitionBy(
        *[F.when(passing, F.col(k).cast("string")).otherwise(own) for k in spec.key]
    ).orderBy("line_no")
    whole_key = per_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lo = F.min(F.when(passing, row)).over(whole_key)
    hi = F.max(F.when(passing, row)).over(whole_key)
    differs = passing & ~lo.eqNullSafe(hi)
    return decoded.withColumns({
        "reason": F.when(differs, F.lit("duplicate_key")).otherwise(F.col("reason")),
        "repeated": F.row_number().over(per_key) > 1,
    })


def accepted_rows(decoded: DataFrame, spec: DumpSpec) -> DataFrame:
    """The typed rows of accepted lines; with a key, identical lines count once."""
    return decoded.filter(F.col("reason").isNull() & ~F.col("repeated")).select(*spec.columns)


def line_outcomes(lines: DataFrame, decoded: DataFrame) -> DataFrame:
    """(outcome, n_lines): every line of a dump is ``loaded``, ``repeated``, ``end_of_data`` or rejected for a reason."""
    outcome = F.coalesce("reason", F.when(F.col("repeated"), "repeated").otherwise("loaded"))
    ends = lines.filter(F.col("line") == END_OF_DATA).select(F.lit("end_of_data").alias("outcome"))
    return decoded.select(outcome.alias("outcome")).union(ends).groupBy("outcome").agg(F.count("*").alias("n_lines"))


def rejected_lines(decoded: DataFrame) -> DataFrame:
    """(line_no, reason) of every rejected line, with its first reason."""
    return decoded.filter(F.col("reason").isNotNull()).select("line_no", "reason")


_FINDING = T.StructType(
    [T.StructField("rule", T.StringType(), False), T.StructField("column_name", T.StringType(), True)]
)


def check_dump(decoded: DataFrame, spec: DumpSpec) -> DataFrame:
    """(rule, column_name, n_lines): lines breaking each rule, per column where the rule is per column.

    Every rule is tested on its own, so one line counts under each rule and
    column it breaks.  ``duplicate_key`` counts lines that pass everything else.
    """
    cols = list(spec.columns)
    def findings_of(rule: str) -> Column:
        zipped = F.arrays_zip(F.col(f"__{rule}").alias("hit"), F.array(*[F.lit(c) for c in cols]).alias("column_name"))
        return F.transform(
            F.filter(zipped, lambda z: z["hit"]),
            lambda z: F.struct(F.lit(rule).alias("rule"), z["column_name"].alias("column_name")),
        )

    per_column = [findings_of(rule) for rule in ("escape", "not_null", "uuid", "timestamp", "json")]
    no_column = F.lit(None).cast("string")
    whole_line = [
        F.when(F.col("__field_count"), F.struct(F.lit("field_count").alias("rule"), no_column.alias("column_name"))),
        F.when(
            F.col("__carriage_return"),
            F.struct(F.lit("carriage_return").alias("rule"), no_column.alias("column_name")),
        ),
        F.when(
            F.col("reason") == "duplicate_key",
            F.struct(F.lit("duplicate_key").alias("rule"), no_column.alias("column_name")),
        ),
    ]
    findings = F.concat(
        F.filter(F.array(*whole_line), lambda f: f.isNotNull()),
        *[F.coalesce(p, F.array().cast(T.ArrayType(_FINDING))) for p in per_column],
    )
    return (
        decoded.select(F.explode(findings).alias("f"))
        .groupBy(F.col("f.rule").alias("rule"), F.col("f.column_name").alias("column_name"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def load_summary(decoded: DataFrame) -> dict[str, int]:
    """Counts of data lines read, accepted and rejected (one small aggregate)."""
    row = decoded.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    ).first()
    return {k: int(row[k]) for k in ("read", "accepted", "rejected")}


def format_timestamp(ts: Column) -> Column:
    """An instant as dump text in UTC: ``YYYY-MM-DD HH:MM:SS[.ffffff]+00``, fraction without trailing zeros.

    Counted from the epoch, so the session's time zone and its clock changes play no part.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.concat(utc.cast("string"), F.lit("+00"))


def encode_dump(df: DataFrame, columns: Sequence[str], timestamp_columns: Sequence[str] = ()) -> DataFrame:
    """One ``line`` per row: the columns as COPY text fields joined by tab."""
    fields = []
    for c in columns:
        value = format_timestamp(F.col(c)) if c in timestamp_columns else F.col(c).cast("string")
        fields.append(copy_escape(value))
    return df.select(F.concat_ws("\t", *fields).alias("line"))


def write_text(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as plain text files, no header, one line per row."""
    lines.select("line").write.mode("errorifexists").text(path)


def read_dump_text(spark, path: str) -> DataFrame:
    """A COPY text file (or folder of them) as ``(line_no, line)`` rows, read in parallel splits.

    ``line_no`` is unique and grows with the position in each file, but is not
    contiguous; it identifies quarantined lines.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )
