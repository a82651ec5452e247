"""Which operations tests and test runs reach, and how the requests to each operation fare.

Every report reads a labelled log, and only the few columns that it needs.  Labels that the catalog doesn't list
play no part in coverage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplabel.operators.ranking import global_rank
from oplabel.sources.storage import write_snapshot

#: Rank error of the latency percentiles: one in a thousand.
PERCENTILE_ACCURACY = 1000
#: Tests that one pass over all tests hands to the driver.
TESTS_AT_ONCE = 1000


def _hits(labelled: DataFrame, catalog: DataFrame, by: str) -> DataFrame:
    """Distinct (``by``, op_id) pairs of the log's rows whose label is a catalog id."""
    ids = catalog.select(F.col("id").alias("op_id")).distinct()
    return labelled.filter(F.col(by).isNotNull()).select(by, "op_id").distinct().join(ids, "op_id", "left_semi")


def coverage_by_kind(labelled: DataFrame, catalog: DataFrame) -> DataFrame:
    """Operations of each (group, version, kind), how many of them the log hits, and how many a test hits."""
    hits = labelled.filter(F.col("op_id").isNotNull()).groupBy(F.col("op_id").alias("id")).agg(
        F.max(F.col("test_name").isNotNull()).alias("tested")
    )
    kind = ["group", "version", "kind"]
    return catalog.select(*kind, "id").distinct().join(hits, "id", "left").groupBy(*kind).agg(
        F.count("*").alias("n_operations"), F.count("tested").alias("n_hit"), F.count_if("tested").alias("n_tested")
    )


def operation_latency(labelled: DataFrame) -> DataFrame:
    """Completed and failed requests per label, and percentiles of their duration in milliseconds.

    A request failed if its response status has a numeric ``code`` of 400 or more.  Percentiles are durations that
    occur; they come from sketches, so a label with most of the log needs no more memory than others.
    """
    status = F.from_json("responsestatus", "code double", {"allowNonNumericNumbers": "false"})
    duration = (F.unix_micros("stage_ts") - F.unix_micros("request_ts")) / 1000
    done = labelled.filter(F.col("stage") == "ResponseComplete").select(
        "op_id", (status.code >= 400).alias("failed"), duration.alias("ms")
    )
    found = done.groupBy("op_id").agg(
        F.count("*").alias("n_requests"), F.count_if("failed").alias("n_failed"),
        F.percentile_approx("ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("p"),
    )
    return found.select(
        "op_id", "n_requests", "n_failed", *[F.get("p", F.lit(i)).alias(f"p{q}_ms") for i, q in enumerate((50, 95, 99))]
    )


def testrun_coverage_changes(labelled: DataFrame, catalog: DataFrame) -> DataFrame:
    """Operations that a test run hits and the run before it didn't (``gained``), or the reverse (``lost``).

    Runs follow each other by their earliest request; runs without a time come last, ties go by id.
    """
    runs = labelled.filter(F.col("testrun_id").isNotNull()).groupBy("testrun_id").agg(F.min("request_ts").alias("began"))
    runs = global_rank(runs.withColumn("undated", F.col("began").isNull()), ["undated", "began", "testrun_id"])
    runs = write_snapshot(runs.select("rank", "testrun_id"), name="test-runs")
    following = runs.join(
        runs.select((F.col("rank") + 1).alias("rank"), F.col("testrun_id").alias("previous_testrun_id")), "rank"
    )
    # A hit counts for its own run and against the next one; where both hit, the sum is 0.
    side = lambda step, sign: F.struct((F.col("rank") + step).alias("rank"), F.lit(sign).alias("side"))
    sides = _hits(labelled, catalog, "testrun_id").join(runs, "testrun_id").select(
        "op_id", F.inline(F.array(side(0, 1), side(1, -1)))
    )
    changed = sides.groupBy("rank", "op_id").agg(F.sum("side").alias("side")).filter("side != 0")
    return changed.join(following, "rank").select(
        "testrun_id", "previous_testrun_id", "op_id", F.when(F.col("side") > 0, "gained").otherwise("lost").alias("change")
    )


def rank_tests_by_new_coverage(labelled: DataFrame, catalog: DataFrame, at_once: int = TESTS_AT_ONCE) -> DataFrame:
    """A short suite that keeps the coverage: each next test adds the most operations not yet covered.

    Tests that cover the same operations differ by name only, so the first name stands for all.  One pass over the
    tests fetches the ``at_once`` best.  What a test adds can only shrink, so the next steps are settled among these
    for as long as the best of them is no worse than the last one was when fetched.  Then another pass follows.
    """
    covers = _hits(labelled, catalog, "test_name").groupBy("test_name").agg(F.sort_array(F.collect_set("op_id")).alias("ops"))
    tests = write_snapshot(covers.groupBy("ops").agg(F.min("test_name").alias("test_name")), name="test-covers")
    covered: set[str] = set()
    steps: list[tuple[int, str, int, int]] = []
    while True:
        known = F.array(*[F.lit(op) for op in sorted(covered)]).cast("array<string>")
        adding = tests.select("test_name", F.array_except("ops", known).alias("new")).filter(F.size("new") > 0)
        best = adding.orderBy(F.size("new").desc(), "test_name").limit(at_once).collect()
        if not best:
            break
        new = {row.test_name: set(row.new) for row in best}
        order = lambda name: (-len(new[name]), name)
        last = order(best[-1].test_name) if len(best) == at_once else (0, "")
        while new and order(name := min(new, key=order)) <= last and new[name]:
            added = new.pop(name)
            covered |= added
            steps.append((len(steps) + 1, name, len(added), len(covered)))
            for others in new.values():
                others -= added
    return labelled.sparkSession.createDataFrame(steps, "step int, test_name string, n_new long, n_covered long")
