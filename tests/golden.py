"""A small hand-made catalog and log whose labelling outcome is known row by row.

Rows are invented for the tests; URIs and ids look like a cluster API but are
made up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oplabel.schema import CATALOG_COLUMNS, CATALOG_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA

NS_PODS = "^/api/v1/namespaces/[^/]+/pods([?].*)?$"
NS_POD = "^/api/v1/namespaces/[^/]+/pods/[^/]+$"

GOLDEN_CATALOG = [
    ("listPods", "get", NS_PODS),
    ("createPod", "post", NS_PODS),
    ("deletePods", "delete", NS_PODS),
    ("watchPods", "watch", NS_PODS),
    ("readPod", "get", NS_POD),
    ("patchPod", "patch", NS_POD),
    ("replacePod", "put", NS_POD),
    ("readPodLog", "get", "^/api/v1/namespaces/[^/]+/pods/[^/]+/log$"),
    ("anyPodPath", "get", "^/api/v1/.*/pods/.+$"),
    ("tieA", "get", "^/apis/apps/v.$"),
    ("tieB", "get", "^/apis/app./v1$"),
    ("versionA", "get", "^/version$"),
    ("versionB", "get", "^/version$"),
    ("health", "get", "healthz"),
    ("headMetrics", "head", "^/metrics$"),
]

# (n, stage, verb, request_uri, op_id); n becomes the request's uuid.
GOLDEN_EVENTS = [
    (1, "ResponseComplete", "list", "/api/v1/namespaces/a/pods?limit=5", None),
    (2, "RequestReceived", "create", "/api/v1/namespaces/a/pods", None),
    (2, "ResponseComplete", "create", "/api/v1/namespaces/a/pods", None),
    (3, "ResponseComplete", "deletecollection", "/api/v1/namespaces/a/pods", None),
    (4, "ResponseComplete", "watchlist", "/api/v1/namespaces/a/pods", None),
    (5, "ResponseComplete", "get", "/api/v1/namespaces/a/pods/p/log", None),
    (6, "ResponseComplete", "update", "/api/v1/namespaces/a/pods/p", None),
    (7, "ResponseComplete", "update", "/api/v1/namespaces/a/pods/p", "legacyA"),
    (8, "ResponseComplete", "patch", "/api/v1/namespaces/a/pods/p", "legacyB"),
    (9, "ResponseComplete", "get", "/apis/apps/v1", None),
    (10, "ResponseComplete", "get", "/version", None),
    (11, "ResponseComplete", "proxy", "/x/healthz/ping", None),
    (12, "ResponseComplete", "connect", "/api/v1/namespaces/a/pods/p", None),
    (13, "ResponseComplete", "get", "/metrics", None),
    (14, "ResponseComplete", "connect", "/nope", None),
    (15, "RequestReceived", "get", "/api/v1/namespaces/a/pods/q", None),
    (15, "ResponseComplete", "get", "/moved", None),
    (16, "ResponseComplete", "watchlist", "/z", None),
    (17, "ResponseComplete", "list", "/zwatch", None),
]


def uuid_of(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def catalog_df(spark: SparkSession, rows=GOLDEN_CATALOG) -> DataFrame:
    full = []
    for op_id, method, regexp in rows:
        values = {"id": op_id, "method": method, "regexp": regexp, "path": "/p", "group": "",
                  "version": "v1", "kind": "Pod", "category": "core", "description": "made up"}
        full.append(tuple(values[c] for c in CATALOG_COLUMNS))
    return spark.createDataFrame(full, CATALOG_SCHEMA)


def events_df(spark: SparkSession, rows=GOLDEN_EVENTS) -> DataFrame:
    full = []
    for n, stage, verb, uri, op_id in rows:
        values = {c: "" for c in EVENT_COLUMNS}
        values.update({
            "audit_id": uuid_of(n), "testrun_id": None, "op_id": op_id, "stage": stage, "level": "Metadata",
            "verb": verb, "request_uri": uri, "user_agent": "made-up-agent", "test_name": None,
            "requestmeta": "{}", "requestspec": "{}", "requeststatus": "{}",
            "responsemeta": "{}", "responsespec": "{}", "responsestatus": "{}",
            "request_ts": None, "stage_ts": None,
        })
        full.append(tuple(values[c] for c in EVENT_COLUMNS))
    return spark.createDataFrame(full, EVENT_SCHEMA)


def labels_by_row(df: DataFrame) -> dict[tuple[int, str], str | None]:
    return {(int(r.audit_id[-12:]), r.stage): r.op_id for r in df.select("audit_id", "stage", "op_id").collect()}
