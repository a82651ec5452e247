"""Requests assembled from a stream, against plain Python over all arrivals, across a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oplabel.schema import ARRIVAL_SCHEMA
from oplabel.streaming import jobs as streams
from oplabel.streaming.requests import assemble_requests
from tests.golden import catalog_df, events_df, uuid_of

POD = "/api/v1/namespaces/a/pods/p"
# Made-up arrivals: (batch, seq, request, stage, verb, uri, request second, stage second).
ARRIVALS = [
    (1, 1, 1, "RequestReceived", "get", POD, 10, 10),
    (1, 3, 2, "RequestReceived", "get", "/nope", None, 5),
    (1, 2, 2, "RequestReceived", "get", "/version", 4, None),  # the smaller seq counts
    (1, 4, 3, "ResponseComplete", "connect", POD, 1, 2),
    (2, 5, 1, "RequestReceived", "get", "/version", 1, 99),  # comes again, changed
    (2, 6, 4, "RequestReceived", "get", "/metrics", None, None),
    (4, 7, 1, "ResponseComplete", "get", POD + "/log", 10, 17),
    (4, 8, 4, "Panic", "get", "/metrics", None, 3),
    (4, 9, 4, "ResponseComplete", "get", "/metrics", None, 4),
    (6, 10, 1, "ResponseComplete", "get", POD, 10, 50),
    (6, 11, 3, "ResponseStarted", "connect", POD, None, 1),
]


def test_records_follow_their_stages_across_batches_and_restarts(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def arrive(batch: int) -> None:
        rows = [r for r in ARRIVALS if r[0] == batch]
        # One row a time: repeated stages can't be told apart by request and stage.
        parts = [
            events_df(spark, [(n, stage, verb, uri, None)]).withColumns({
                "seq": F.lit(seq).cast("long"), "batch_no": F.lit(batch).cast("long"),
                "request_ts": F.timestamp_seconds(F.lit(begun).cast("long")), "stage_ts": F.timestamp_seconds(F.lit(at).cast("long")),
            })
            for _, seq, n, stage, verb, uri, begun, at in rows
        ]
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        whole.select(*ARRIVAL_SCHEMA.fieldNames()).coalesce(1).write.parquet(str(tmp_path / f"batch-{batch}"))
        file = next((tmp_path / f"batch-{batch}").glob("part-*.parquet"))
        os.link(file, inbox / file.name)
        os.utime(inbox / file.name, (1_700_000_000 + batch, 1_700_000_000 + batch))

    paths = streams.StreamPaths(checkpoint=str(tmp_path / "checkpoint"), sink=str(tmp_path / "sink"))
    run = lambda: {r.audit_id: tuple(r)[1:] for r in assemble_requests(spark, str(inbox), catalog_df(spark), paths).collect()}
    arrive(1)
    arrive(2)
    second = 1_000_000
    assert run() == {
        uuid_of(1): ("readPod", ["RequestReceived"], "open", None, 0),
        uuid_of(2): ("versionA", ["RequestReceived"], "open", None, None),
        uuid_of(3): (None, ["ResponseComplete"], "completed", 1, second),
        uuid_of(4): (None, ["RequestReceived"], "open", None, None),
    }
    # Many small batches must not each open the state store: a run updates each state once.
    stateful = [folder.parent for folder in (tmp_path / "checkpoint").glob("*/state")]
    assert stateful and all(len(list(stream.glob("commits/[0-9]*"))) == 1 for stream in stateful)
    arrive(4)
    arrive(6)
    expected = {
        uuid_of(1): ("readPodLog", ["RequestReceived", "ResponseComplete"], "completed", 4, 7 * second),
        uuid_of(2): ("versionA", ["RequestReceived"], "open", None, None),
        uuid_of(3): (None, ["ResponseComplete", "ResponseStarted"], "completed", 1, second),
        uuid_of(4): (None, ["Panic", "RequestReceived", "ResponseComplete"], "panicked", 4, None),
    }
    assert run() == expected
    assert run() == expected
