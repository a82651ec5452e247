"""Sampling a corpus so that its sources, languages and topics get given shares.

Iterative proportional fitting finds one factor per source, language and topic such that the token weights meet all
three sets of shares at once.  A document is kept with the product of its factors as its probability, at most 1.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oplabel.llm.texts import WHITE_SPACE, keep_rows, read_documents, text_or_empty
from oplabel.sources.storage import write_snapshot

#: How far natural shares are evened out: a share s becomes s ** exponent, scaled to sum to one.
EXPONENTS = {"source": 0.7, "lang": 0.8, "topic": 1.0}
#: More kinds of text than this are raked as Spark tables, fewer in memory.  Both take the same steps and stop alike.
MAX_CELLS_IN_MEMORY = 100_000
#: The scarcest texts, up to this share of the tokens, are kept whole and do not hold down the rate of all others.
SCARCE = 0.01
#: Bounds of a factor.  Shares that contradict each other would drive factors apart for ever.
FACTOR_RANGE = (1e-30, 1e30)
#: Raking ends after this many rounds, or once no step moves more than the tolerance, as a share of the mixture.
ROUNDS, TOLERANCE = 100, 1e-9
HASH_BITS = 53


def text_form(text: Column) -> Column:
    """A coarse topic for texts that carry none: what kind of text it is, by its length and punctuation."""
    words = F.length(text) / 6 + 1
    count = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    return (
        F.when(count("|") > words / 10, "table")
        .when(count("{};=<>") > words / 10, "markup")
        .when(count("0123456789") > words, "figures")
        .when(words < 100, "note")
        .when(words > 1000, "long form")
        .otherwise("prose")
    )


def cell_rates(cells: np.ndarray, factors: list[np.ndarray], cap: float = np.inf) -> np.ndarray:
    return np.minimum(cap, np.prod([f[cells[:, k]] for k, f in enumerate(factors)], axis=0))


def rake(cells: np.ndarray, weights: np.ndarray, targets: list[np.ndarray], cap: float = np.inf) -> list[np.ndarray]:
    """One factor per value of each dimension, so that the weighted cells sum to the target shares.

    ``cells`` holds each cell's value number per dimension.  Every step scales one dimension to its targets.  No cell is
    scaled by more than ``cap``.
    """
    factors = [(target > 0).astype(float) for target in targets]
    for _ in range(ROUNDS):
        moved = 0.0
        for d, target in enumerate(targets):
            now = np.bincount(cells[:, d], weights * cell_rates(cells, factors, cap), minlength=len(target))
            step = np.divide(target, now, out=np.ones_like(target), where=now > 0)
            factors[d] = np.where(target > 0, np.clip(factors[d] * step, *FACTOR_RANGE), 0.0)
            moved = max(moved, np.abs(target - now).sum())
        if moved <= TOLERANCE:
            break
    return factors


def rate_level(rate: Column) -> Column:
    """Rates that differ by less than 1 % are looked at together."""
    return F.ceil(F.log(F.greatest(rate, F.lit(1e-300))) * 100)


def common_rate(levels: np.ndarray, rates: np.ndarray, weights: np.ndarray, scarce: float) -> float:
    """The highest rate of all levels but the scarcest, which hold up to the ``scarce`` share of the tokens."""
    falling = np.argsort(-levels)
    return rates[falling][np.cumsum(weights[falling]) > scarce * weights.sum()][0]


def share_out(total: float, target: np.ndarray, available: np.ndarray) -> np.ndarray:
    """Split a total by the target shares; what a value lacks goes to the others."""
    level, short = total, np.zeros(len(target), bool)
    while (now := available < level * target * (1 - 1e-12)).sum() > short.sum():
        short = now
        level = (total - available[short].sum()) / (target[~short].sum() or 1)
    return np.where(short, available, level * target)


def keep_factors(
    cells: np.ndarray, weights: np.ndarray, targets: list[np.ndarray], firm: list[int], scarce: float = SCARCE
) -> list[np.ndarray]:
    """Factors whose product, at most 1, is the probability to keep a cell's documents.

    The rate of the whole is as large as the targets allow for all but the ``scarce`` share of the tokens.  Cells too
    scarce for that rate are kept whole, and the others are raked to the shares left open.  The dimensions in ``firm``
    meet their targets in any case.
    """
    factors = rake(cells, weights, targets)
    rates = cell_rates(cells, factors)
    if not rates.any():
        return factors
    levels, level = np.unique(np.ceil(np.log(np.maximum(rates, 1e-300)) * 100), return_inverse=True)
    tops = np.zeros(len(levels))
    np.maximum.at(tops, level, rates)
    highest = common_rate(levels, tops, np.bincount(level, weights), scarce)
    available = [np.bincount(cells[:, d], weights * (rates > 0), minlength=len(t)) for d, t in enumerate(targets)]
    for d in firm:
        highest = max(highest, np.divide(targets[d], available[d], out=np.zeros(len(targets[d])), where=available[d] > 0).max())
    total = (weights * np.minimum(1, rates / highest)).sum()
    return rake(cells, weights, [share_out(total, t, a) for t, a in zip(targets, available)], cap=1.0)


def factors_in_memory(cells: DataFrame, rules: Mapping[str, Mapping[str, float] | float]) -> list[DataFrame]:
    """For each column of ``rules`` a table of its values and their factors; ``n`` is the tokens of a cell."""
    found = cells.select(*[f"_{c}" for c in rules], "n").collect()
    weights = np.array([r.n for r in found], dtype=float) / (sum(r.n for r in found) or 1)
    numbers = [{v: i for i, v in enumerate(sorted({r[d] for r in found}))} for d in range(len(rules))]
    grid = np.array([[number[r[d]] for d, number in enumerate(numbers)] for r in found], dtype=int).reshape(-1, len(rules))
    shares = []
    for d, (number, rule) in enumerate(zip(numbers, rules.values())):
        natural = np.bincount(grid[:, d], weights, minlength=len(number))
        wanted = np.array([rule.get(v, 0.0) for v in number]) if isinstance(rule, Mapping) else natural**rule
        shares.append(wanted / (wanted.sum() or 1))
    firm = [d for d, rule in enumerate(rules.values()) if isinstance(rule, Mapping)]
    factors = keep_factors(grid, weights, shares, firm)
    return [
        F.broadcast(cells.sparkSession.createDataFrame(list(zip(number, factor.tolist())), f"_{c} string, {c}_factor double"))
        for c, number, factor in zip(rules, numbers, factors)
    ]


def _with_rates(cells: DataFrame, tables: Mapping[str, DataFrame], cap: float) -> DataFrame:
    rate = F.lit(1.0)
    for c, table in tables.items():
        cells = cells.join(table.select(f"_{c}", F.col("factor").alias(f"{c}_factor")), f"_{c}")
        rate = rate * F.col(f"{c}_factor")
    return cells.withColumn("rate", F.least(rate, F.lit(cap)))


def _rake_tables(cells: DataFrame, tables: dict[str, DataFrame], cap: float = float("inf")) -> dict[str, DataFrame]:
    """``rake`` for tables of values with their ``target``; returns them with their ``factor``."""
    whole = F.when(F.col("target") > 0, 1.0).otherwise(0.0)
    tables = {c: table.select(f"_{c}", "target", whole.alias("factor")) for c, table in tables.items()}
    for _ in range(ROUNDS):
        moved = 0.0
        for c in tables:
            now = _with_rates(cells, tables, cap).groupBy(f"_{c}").agg(F.sum(F.col("weight") * F.col("rate")).alias("now"))
            step = F.when(F.col("now") > 0, F.col("target") / F.col("now")).otherwise(1.0)
            factor = F.greatest(F.least(F.col("factor") * step, F.lit(FACTOR_RANGE[1])), F.lit(FACTOR_RANGE[0]))
            stepped = tables[c].join(now, f"_{c}").select(
                f"_{c}", "target", F.when(F.col("target") > 0, factor).otherwise(0.0).alias("factor"),
                F.abs(F.col("target") - F.col("now")).alias("moved"),
            )
            tables = tables | {c: write_snapshot(stepped, name="factors")}
            moved = max(moved, tables[c].agg(F.sum("moved")).first()[0])
        if moved <= TOLERANCE:
            break
    return tables


def _share_out_table(total: float, table: DataFrame) -> DataFrame:
    """``share_out`` for a table of values with their ``target`` and what is ``available``."""
    level, n_short = total, 0
    while True:
        short = F.col("available") < F.lit(level * (1 - 1e-12)) * F.col("target")
        found = table.agg(
            F.count_if(short).alias("n"), F.sum(F.when(short, F.col("available")).otherwise(0.0)).alias("whole"),
            F.sum(F.when(short, 0.0).otherwise(F.col("target"))).alias("rest"),
        ).first()
        if found.n <= n_short:
            return table.withColumn("target", F.when(short, F.col("available")).otherwise(F.col("target") * level))
        level, n_short = (total - found.whole) / (found.rest or 1), found.n


def factors_as_tables(
    cells: DataFrame, rules: Mapping[str, Mapping[str, float] | float], scarce: float = SCARCE
) -> list[DataFrame]:
    """What ``factors_in_memory`` gives, for any number of cells: sums and factors stay in Spark tables."""
    total = cells.agg(F.sum("n")).first()[0]
    cells = cells.withColumn("weight", F.col("n") / F.lit(total))
    tables = {}
    for c, rule in rules.items():
        values = cells.groupBy(f"_{c}").agg(F.sum("weight").alias("natural"))
        if isinstance(rule, Mapping):
            named = cells.sparkSession.createDataFrame([(v, float(x)) for v, x in rule.items()], f"_{c} string, wanted double")
            values = values.join(F.broadcast(named), f"_{c}", "left").fillna(0.0, "wanted")
        else:
            values = values.withColumn("wanted", F.pow("natural", F.lit(float(rule))))
        values = write_snapshot(values, name="values")
        target = F.col("wanted") / F.lit(values.agg(F.sum("wanted")).first()[0] or 1.0)
        tables[c] = values.select(f"_{c}", target.alias("target"), F.when(target > 0, 1.0).otherwise(0.0).alias("factor"))

    open_cells = _with_rates(cells, tables, 1.0)
    available = {
        c: write_snapshot(
            table.join(open_cells.groupBy(f"_{c}").agg(F.sum(F.col("weight") * F.col("rate")).alias("available")), f"_{c}"),
            name="available",
        )
        for c, table in tables.items()
    }
    rated = _with_rates(cells, _rake_tables(cells, tables), float("inf"))
    by_level = rated.groupBy(rate_level(F.col("rate")).alias("level"))
    levels = by_level.agg(F.max("rate").alias("rate"), F.sum("weight").alias("weight")).collect()
    highest = common_rate(*[np.array([r[c] for r in levels], float) for c in ("level", "rate", "weight")], scarce)
    for c, rule in rules.items():
        if isinstance(rule, Mapping):
            scarcest = available[c].filter("available > 0").agg(F.max(F.col("target") / F.col("available"))).first()[0]
            highest = max(highest, scarcest or 0.0)
    kept = rated.agg(F.sum(F.col("weight") * F.least(F.col("rate") / F.lit(float(highest or 1)), F.lit(1.0)))).first()[0]
    opened = {c: _share_out_table(kept, table).drop("available") for c, table in available.items()}
    return [t.select(f"_{c}", F.col("factor").alias(f"{c}_factor")) for c, t in _rake_tables(cells, opened, 1.0).items()]


def keep_probabilities(
    docs: DataFrame,
    tokens: Column,
    targets: Mapping[str, Mapping[str, float] | float] = EXPONENTS,
    id_column: str = "doc_id",
    seed: int = 17,
    draw_column: str | None = None,
) -> DataFrame:
    """Each row's number of tokens, its probability to be kept, and whether it is ``sampled``.

    ``targets`` names the columns to balance.  A mapping gives the share of each value, and values it leaves out split
    nothing; a number evens out the natural shares by that exponent.  Probabilities are as large as the shares allow.
    Under an exponent, values too scarce for their share are kept whole and the others share the rest.  Null is a value like any other.  A row's draw depends only on its
    id (or its ``draw_column``) and the seed, so repeated ids share their draw.  Empty texts count as one token; an empty table gives no rows.
    """
    names = list(targets)
    value = lambda c: F.coalesce(docs[c].cast("string"), F.lit("\0null")).alias(f"_{c}")
    counted = F.greatest(tokens, F.lit(1)).cast("long").alias("n_tokens")
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs[draw_column or id_column]), 64 - HASH_BITS) / F.lit(float(2**HASH_BITS))
    rows = write_snapshot(docs.select(docs[id_column], drawn.alias("_draw"), *[value(c) for c in names], counted), name="token-counts")
    cells = write_snapshot(rows.groupBy(*[f"_{c}" for c in names]).agg(F.sum("n_tokens").alias("n")), name="cells")
    in_memory = cells.count() <= MAX_CELLS_IN_MEMORY
    probability = F.lit(1.0)
    for c, factors in zip(names, (factors_in_memory if in_memory else factors_as_tables)(cells, targets)):
        rows = rows.join(factors, f"_{c}")
        probability = probability * F.col(f"{c}_factor")
    probability = F.least(probability, F.lit(1.0))
    return rows.select(
        id_column, *[F.when(F.col(f"_{c}") != "\0null", F.col(f"_{c}")).alias(c) for c in names], "n_tokens",
        probability.alias("probability"), (F.col("_draw") < probability).alias("sampled"),
    )


def with_topic(docs: DataFrame) -> DataFrame:
    """The documents with a ``topic``, taken from the form of their text."""
    return docs.withColumn("topic", text_form(text_or_empty(docs)))


def n_words(docs: DataFrame) -> Column:
    return F.size(F.array_remove(F.split(text_or_empty(docs), WHITE_SPACE), ""))


def sample_mix(docs: DataFrame) -> DataFrame:
    """The rows that a draw by their probabilities takes into the mixture.

    The draw comes from the id.  Rows that repeat one share the draw, but each has the probability of its own kind.
    """
    def judge(rows: DataFrame, place: str) -> DataFrame:
        topical = with_topic(rows)
        found = keep_probabilities(topical, n_words(topical), id_column=place, draw_column="doc_id")
        return found.select(place, F.col("sampled").alias("kept"))

    return keep_rows(docs, judge)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability in the mixture, and whether it is sampled."""
    docs = with_topic(read_documents(spark, tables_dir, "doc_id", "text", "source", "lang"))
    return keep_probabilities(docs, n_words(docs))
