"""Who uses which operation, and which request fields: where tests are missing and whom a new catalog would hit.

The reports read a labelled log, or the log and the operations of its keys, and only the few columns that they need.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oplabel.schema import KEY
from oplabel.sources.storage import write_snapshot

#: Columns with the JSON objects that a client sends.
REQUEST_FIELDS = ("requestmeta", "requestspec", "requeststatus")
PATHS = pa.list_(pa.list_(pa.string()))


def untested_operations_in_use(labelled: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog operations that events outside tests hit and no test does, with their requests and clients."""
    tested = labelled.filter(F.col("test_name").isNotNull()).select("op_id")
    untested = catalog.select(F.col("id").alias("op_id")).distinct().join(tested, "op_id", "left_anti")
    return labelled.join(untested, "op_id").groupBy("op_id").agg(
        F.count_distinct("audit_id").alias("n_requests"), F.count_distinct("user_agent").alias("n_clients"),
        F.max("request_ts").alias("last_request_ts"),
    )


def clients_of_operations(events: DataFrame, replaced: DataFrame) -> DataFrame:
    """Clients that call the operations of ``replaced``, and how many of their requests no operation takes over.

    ``replaced`` has a row per key: ``op_id``, its operation now, and ``new_op_id``, the one that takes over or NULL.
    Clients without a name form one group.  A client's requests are counted in two steps, so none needs a task for itself.
    """
    client = ["op_id", "user_agent"]
    calls = events.select(*KEY, "user_agent", "audit_id", "request_ts").join(replaced, KEY)
    requests = calls.groupBy(*client, "audit_id").agg(
        F.max(F.col("new_op_id").isNull()).alias("uncovered"), F.max("request_ts").alias("request_ts")
    )
    return requests.groupBy(*client).agg(
        F.count("*").alias("n_requests"), F.count_if("uncovered").alias("n_uncovered"), F.max("request_ts").alias("last_request_ts")
    )


def member_paths(text: str) -> list[list[str]]:
    """The path of names to every object member in a JSON text, sorted; array elements share the path of their array.

    A repeated name stands for its last value.  Text that isn't strict JSON, or is nested too deeply to read, has no
    members.  Half of a surrogate pair in a name becomes a question mark.
    """

    def refuse(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        open_values = [((), json.loads(text, parse_constant=refuse, parse_int=str, parse_float=str))]
    except (ValueError, RecursionError):
        return []
    found = set()
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            below = [((*path, name.encode("utf-8", "replace").decode()), member) for name, member in value.items()]
            found.update(longer for longer, _ in below)
            open_values += below
        elif isinstance(value, list):
            open_values += [(path, element) for element in value]
    return [list(path) for path in sorted(found)]


def _member_paths() -> Callable[[str], Column]:
    """``member_paths`` for a column.  Members at any depth can't be listed with built-in functions.

    Requests repeat each other, so a text is read once per Arrow batch.
    """

    @F.arrow_udf("array<array<string>>")
    def paths(texts: pa.Array) -> pa.Array:
        known = texts.dictionary_encode()
        return pa.array([member_paths(text) for text in known.dictionary.to_pylist()], PATHS).take(known.indices)

    return paths


def field_coverage(labelled: DataFrame) -> DataFrame:
    """Every field that requests to an operation set, with the requests and the tests that set it.

    Requests that set the same fields are counted together before their fields are listed one by one, so the rows that
    are shuffled by field follow the number of different requests, not of all.
    """
    text = F.inline(F.array(*[F.struct(F.lit(c).alias("source"), F.col(c).alias("text")) for c in REQUEST_FIELDS]))
    texts = labelled.filter(F.col("op_id").isNotNull()).select("op_id", "audit_id", "test_name", text)
    of = ["op_id", "source"]
    rows = write_snapshot(
        texts.select(*of, "audit_id", "test_name", _member_paths()("text").alias("paths")).filter(F.size("paths") > 0),
        name="request-fields",
    )
    # The stages of one request can set different fields.
    merged = F.array_sort(F.array_distinct(F.flatten(F.collect_set("paths")))).alias("paths")
    alike = rows.groupBy(*of, "audit_id").agg(merged).groupBy(*of, "paths").agg(F.count("*").alias("n"))
    requests = alike.select(*of, "n", F.explode("paths").alias("path")).groupBy(*of, "path").agg(F.sum("n").alias("n_requests"))
    by_test = rows.filter(F.col("test_name").isNotNull()).select(*of, "test_name", "paths").distinct()
    tests = by_test.select(*of, "test_name", F.explode("paths").alias("path")).groupBy(*of, "path").agg(
        F.count_distinct("test_name").alias("n_tests")
    )
    return requests.join(tests, [*of, "path"], "left").select(
        *of, "path", "n_requests", F.coalesce("n_tests", F.lit(0)).cast("long").alias("n_tests")
    )
