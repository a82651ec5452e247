from oplabel.operators.labelling import label_events
from tests.golden import catalog_df, events_df, labels_by_row

RC = "ResponseComplete"
RR = "RequestReceived"

EXPECTED_OVERWRITE = {
    (1, RC): "listPods",
    (2, RR): "createPod",
    (2, RC): "createPod",
    (3, RC): "deletePods",
    (4, RC): "watchPods",
    (5, RC): "readPodLog",
    (6, RC): "replacePod",
    (7, RC): "replacePod",
    (8, RC): "legacyB",
    (9, RC): "tieB",
    (10, RC): "versionA",
    (11, RC): "health",
    (12, RC): None,
    (13, RC): None,
    (14, RC): None,
    (15, RR): "readPod",
    (15, RC): None,
    (16, RC): None,
    (17, RC): None,
}


def test_label_events_overwrite(spark):
    out = label_events(events_df(spark), catalog_df(spark))
    assert labels_by_row(out) == EXPECTED_OVERWRITE
    assert out.columns == events_df(spark).columns


def test_label_events_keep(spark):
    out = label_events(events_df(spark), catalog_df(spark), on_existing="keep")
    expected = dict(EXPECTED_OVERWRITE)
    expected[(7, RC)] = "legacyA"
    assert labels_by_row(out) == expected


def test_run_totals_equal_the_summary_report(spark, small_dir):
    from oplabel.plans import jobs

    reports = {}
    jobs.label_events(spark, small_dir, reports)
    assert reports["run_summary"].collect() == jobs.run_summary(spark, small_dir).collect()
