"""The stored key table equals a full run, and tests only what is new."""

from pyspark.sql import functions as F
import pytest

from oplabel.operators import labelling
from oplabel.plans import jobs
from oplabel.schema import KEY
from oplabel.sources.tables import read_catalog, read_events, read_stream_table


def full_run(events, catalog):
    keys = events.select(*KEY).distinct().withColumn("op_id", F.lit(None).cast("string"))
    winners = {(r.request_uri, r.verb): r.op_id for r in labelling.key_winners(keys, catalog).collect()}
    return {(r.request_uri, r.verb): winners.get((r.request_uri, r.verb)) for r in keys.collect()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_maintained_labels_equal_full_runs(spark, request, folder):
    tables, reports = request.getfixturevalue(folder), {}
    got = jobs.maintain_key_labels(spark, tables, reports=reports).collect()
    log, stream = read_events(spark, tables).select(*KEY), read_stream_table(spark, tables).select(*KEY)
    first = {tuple(r) for r in log.distinct().collect()}
    restored = jobs.clone_catalog(spark, tables)
    new_catalog = restored.join(reports["invalid_patterns"].select("regexp").distinct(), "regexp", "left_anti")
    both = log.unionByName(stream)
    old, new = full_run(both, read_catalog(spark, tables)), full_run(both, new_catalog)
    assert {(r.request_uri, r.verb): (r.added_in, r.old_op_id, r.op_id) for r in got} == {
        key: (1 if key in first else 2, old[key], new[key]) for key in old
    }
    assert len(got) == len(old)
