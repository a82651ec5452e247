"""Declared schemas of the catalog and the audit log.

Both tables are flat and all text except the two timestamps.  Spark file
sources do not enforce NOT NULL or keys, so the constraints are kept here as
plain lists and checked by ``oplabel.sources.dump``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Catalog columns, in declared order.  All are NOT NULL; the table has no key.
CATALOG_COLUMNS = [
    "id", "method", "path", "regexp", "group", "version", "kind", "category", "description",
]
CATALOG_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CATALOG_COLUMNS])
CATALOG_NOT_NULL = list(CATALOG_COLUMNS)

# Audit log columns, in declared order (the order of a COPY dump line).
EVENT_COLUMNS = [
    "audit_id", "testrun_id", "op_id", "stage", "level", "verb", "request_uri",
    "user_agent", "test_name",
    "requestkind", "requestapiversion", "requestmeta", "requestspec", "requeststatus",
    "responsekind", "responseapiversion", "responsemeta", "responsespec", "responsestatus",
    "request_ts", "stage_ts",
]
TIMESTAMP_COLUMNS = ["request_ts", "stage_ts"]
JSON_COLUMNS = [
    "requestmeta", "requestspec", "requeststatus", "responsemeta", "responsespec", "responsestatus",
]
NULLABLE_EVENT_COLUMNS = ["testrun_id", "op_id", "user_agent", "test_name", "request_ts", "stage_ts"]
EVENT_NOT_NULL = [c for c in EVENT_COLUMNS if c not in NULLABLE_EVENT_COLUMNS]
EVENT_KEY = ["audit_id", "stage"]
EVENT_SCHEMA = T.StructType([
    T.StructField(c, T.TimestampType() if c in TIMESTAMP_COLUMNS else T.StringType(), True)
    for c in EVENT_COLUMNS
])

# The stream of newly arriving events: two leading columns, then the log's columns.
STREAM_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), True), T.StructField("ingest_ts", T.TimestampType(), True)]
    + list(EVENT_SCHEMA.fields)
)

# Events in the batches they arrived in.
ARRIVAL_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), True), T.StructField("batch_no", T.LongType(), True)] + list(EVENT_SCHEMA.fields)
)

# The unit of labelling.
KEY = ["request_uri", "verb"]
