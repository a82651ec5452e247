"""Label coverage over ranges of days, from one small stored summary per day.

A key that several days share must count once, so daily counts can't be added up.  Each day keeps two sketches instead,
of its labelled and its unlabelled keys.  Sketches merge, and a merged one estimates the number of distinct keys in all
its days.  So the log is read once, and any range of days is answered from the summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplabel.operators.matching import is_pending

#: Sketches keep 2**13 hashes (64 KB).  Up to that many keys counts are exact, beyond it their standard error is 1.1 %.
LOG_ENTRIES = 13
SPANS = (1, 7, 28)
SECONDS_A_DAY = 86400


def daily_summaries(events: DataFrame) -> DataFrame:
    """(day, labelled, pending): the sketches of each UTC day's keys.  Rows without a request time are in no day."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("request_ts") / SECONDS_A_DAY).cast("int"))
    # The length in front keeps apart pairs that read the same when joined.
    key = F.concat_ws(":", F.length("request_uri").cast("string"), "request_uri", "verb")
    keys = events.filter(F.col("request_ts").isNotNull()).select(day.alias("day"), key.alias("key"), is_pending().alias("is_pending"))
    return keys.groupBy("day").agg(
        F.theta_sketch_agg(F.when(~F.col("is_pending"), F.col("key")), LOG_ENTRIES).alias("labelled"),
        F.theta_sketch_agg(F.when(F.col("is_pending"), F.col("key")), LOG_ENTRIES).alias("pending"),
    )


def coverage_of_last_days(summaries: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Distinct keys with a labelled row and with an unlabelled row, in the ``n_days`` days up to each day that has rows.

    Several summaries of one day, of parts of its rows, count as one.
    """
    last_days = summaries.select(F.col("day").alias("last_day")).distinct()
    ago = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ago")
    reached = summaries.select("day", ago).distinct().select("day", "ago", F.date_add("day", F.col("ago")).alias("last_day"))
    n_days = F.explode(F.filter(F.array(*map(F.lit, spans)), lambda n: n > F.col("ago"))).alias("n_days")
    windows = reached.join(last_days, "last_day").select("day", "last_day", n_days)
    distinct = lambda sketch: F.theta_sketch_estimate(F.theta_union_agg(sketch, LOG_ENTRIES)).cast("double")
    return windows.join(summaries, "day").groupBy("last_day", "n_days").agg(
        distinct("labelled").alias("found"), distinct("pending").alias("not_found")
    )
