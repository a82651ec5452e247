import numpy as np
import pytest
from pyspark.sql import functions as F

from oplabel.llm import source_mix
from oplabel.llm.source_mix import (
    cell_rates,
    factors_as_tables,
    factors_in_memory,
    keep_factors,
    keep_probabilities,
    n_words,
    rake,
    with_topic,
)


def test_raked_weights_meet_every_marginal():
    rng = np.random.default_rng(2)
    cells = np.array([(a, b, c) for a in range(5) for b in range(3) for c in range(2)])
    weights = rng.random(len(cells))
    targets = [t / t.sum() for t in (rng.random(5), rng.random(3), rng.random(2))]
    factors = rake(cells, weights, targets)
    scaled = weights * np.prod([f[cells[:, k]] for k, f in enumerate(factors)], axis=0)
    for k, target in enumerate(targets):
        assert np.allclose(np.bincount(cells[:, k], scaled), target, atol=1e-6)


def test_expected_and_drawn_tokens_follow_the_given_shares(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.when(F.col("id") % 3 == 0, "hot").otherwise("s").alias("source"),
        F.when(F.col("id") % 7 < 4, "en").otherwise("de").alias("lang"),
    )
    targets = {"source": {"hot": 0.2, "s": 0.8}, "lang": {"en": 0.5, "de": 0.5}}
    got = keep_probabilities(docs, n_words(docs), targets).cache()
    assert got.count() == 20_000
    assert abs(got.agg(F.max("probability")).first()[0] - 1) < 1e-9
    for weight, slack in ((F.col("probability"), 1e-6), (F.col("sampled").cast("double"), 0.02)):
        total = got.agg(F.sum(weight)).first()[0]
        for column, shares in targets.items():
            for r in got.groupBy(column).agg(F.sum(weight).alias("w")).collect():
                assert abs(r.w / total - shares[r[column]]) < slack


def test_a_stray_row_leaves_the_rate_of_the_others(spark):
    def kept(strays):
        docs = spark.range(20_000 + strays).select(
            F.col("id").alias("doc_id"), F.lit("a b c").alias("text"),
            F.when(F.col("id") >= 20_000, "stray").when(F.col("id") % 3 == 0, "hot").otherwise("s").alias("source"),
            F.when(F.col("id") >= 20_000, None).when(F.col("id") % 7 < 4, "en").otherwise("de").alias("lang"),
        )
        got = keep_probabilities(docs, n_words(docs), {"source": 0.7, "lang": 0.8})
        return {r.source: r.p for r in got.groupBy("source").agg(F.avg("probability").alias("p")).collect()}

    without, with_stray = kept(0), kept(1)
    assert with_stray["stray"] > 0.999
    assert all(abs(with_stray[source] - p) < 0.01 for source, p in without.items())


def test_scarce_cells_are_kept_whole_and_the_others_meet_the_open_shares():
    cells = np.array([(a, b) for a in range(3) for b in range(2)])
    weights = np.array([0.3, 0.2995, 0.2, 0.2, 0.0003, 0.0002])
    targets = [np.array([0.5, 0.4, 0.1]), np.array([0.4, 0.6])]
    got = cell_rates(cells, keep_factors(cells, weights, targets, []), 1.0) * weights
    assert np.allclose(got[4:], weights[4:], rtol=1e-3)
    assert np.isclose(got[:2].sum() / got[2:4].sum(), 0.5 / 0.4) and np.isclose(got[::2].sum() / got.sum(), 0.4)
    firm = cell_rates(cells, keep_factors(cells, weights, targets, [0]), 1.0) * weights
    assert np.allclose(np.bincount(cells[:, 0], firm) / firm.sum(), targets[0], rtol=1e-3)


def test_each_of_many_small_sources_has_its_own_share(spark):
    docs = spark.range(10_000).select(
        F.col("id").alias("doc_id"), F.lit("a b c").alias("text"),
        F.when(F.col("id") < 4000, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 2000)).alias("source"),
    )
    got = keep_probabilities(docs, n_words(docs), {"source": 0.7})
    small = got.agg(F.sum(F.when(F.col("source") != "big", F.col("probability"))) / F.sum("probability")).first()[0]
    assert abs(small - 2000 * 0.0003**0.7 / (2000 * 0.0003**0.7 + 0.4**0.7)) < 1e-6
    named = keep_probabilities(docs, n_words(docs), {"source": {"big": 0.5, "s7": 0.5}}).groupBy("source")
    kept = {r.source: r.p for r in named.agg(F.sum("probability").alias("p")).filter("p > 0").collect()}
    assert kept.keys() == {"big", "s7"} and abs(kept["big"] - 3) < 1e-6 and abs(kept["s7"] - 3) < 1e-6


@pytest.mark.parametrize("rules", [{"source": 0.7, "lang": 0.8}, {"source": 0.7, "lang": {"en": 0.7, "de": 0.3}}])
def test_tables_give_the_factors_found_in_memory(spark, rules):
    cells = spark.createDataFrame(
        [("a", "en", 5000), ("a", "de", 900), ("b", "en", 2000), ("b", "de", 1500), ("stray", "en", 3), ("b", "fr", 20)],
        "_source string, _lang string, n long",
    )
    rates = []
    for way in (factors_in_memory, factors_as_tables):
        rated = cells
        for c, factors in zip(rules, way(cells, rules)):
            rated = rated.join(factors, f"_{c}")
        rates.append({(r._source, r._lang): min(1.0, r.source_factor * r.lang_factor) for r in rated.collect()})
    assert len(rates[1]) == 6 and all(abs(rates[0][cell] - rate) < 1e-9 for cell, rate in rates[1].items()), rates


def test_probabilities_are_the_same_on_both_sides_of_the_memory_limit(spark, monkeypatch):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.concat(F.lit("s"), F.floor(F.sqrt("id"))).alias("source"),
        F.when(F.col("id") % 11 < 7, "en").otherwise("de").alias("lang"),
    )
    found = []
    for limit in (1000, 1):
        monkeypatch.setattr(source_mix, "MAX_CELLS_IN_MEMORY", limit)
        got = keep_probabilities(docs, n_words(docs), {"source": 0.7, "lang": 0.8}).collect()
        found.append({r.doc_id: (r.probability, r.sampled) for r in got})
    assert all(abs(found[0][i][0] - p) < 1e-9 and found[0][i][1] == sampled for i, (p, sampled) in found[1].items())


def test_odd_rows_have_a_probability(make_documents, odd_rows):
    docs = with_topic(make_documents(odd_rows))
    got = keep_probabilities(docs, n_words(docs)).collect()
    assert len(got) == len(odd_rows)
    assert all(0 < r.probability <= 1 and r.n_tokens >= 1 and r.lang is None for r in got)
    assert len({r.sampled for r in got if r.doc_id == 15}) == 1
    empty = with_topic(make_documents([]))
    assert keep_probabilities(empty, n_words(empty)).collect() == []
