import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from oplabel.llm import ranked_search


def terms(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def score_all(docs, items, best=10):
    """Every document scored for every item."""
    counted = [(i, terms(text)) for i, text in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text))
    out = []
    for item, wanted in asked.items():
        scores = []
        for doc_id, counts in counted:
            m = 100 - 90 + 90 * counts.total() * n_docs // (total or 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (1000000000 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in wanted if t in counts
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scores)[:best], 1)]
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranks_and_scores_equal_those_of_scoring_everything(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select(*columns).collect()]
    got = [tuple(r) for r in ranked_search.benchmark_neighbours(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(score_all(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text")), key=repr)


def test_odd_rows_in_small_blocks_and_several_passes(spark, make_documents, odd_rows, monkeypatch):
    monkeypatch.setattr(ranked_search, "ENTRIES_AT_ONCE", 3)
    monkeypatch.setattr(ranked_search, "ROWS_AT_ONCE", 2)
    monkeypatch.setattr(ranked_search, "TEXT_BYTES", 1000)
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 20)
    items = [(1, "one ONE two"), (1, "river"), (2, None), (3, "é中🙂 a"), (None, "the word5"), (4, "absent"), (5, "a b c d")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in ranked_search.search(make_documents(odd_rows), queries, best=3).collect()]
    assert sorted(got, key=repr) == sorted(score_all(odd_rows, items, best=3), key=repr)
    assert ranked_search.search(make_documents([]), queries).collect() == []
    assert ranked_search.search(make_documents(odd_rows), queries.limit(0)).collect() == []


def test_reading_stops_once_the_best_are_final(monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_READ", 1)
    rng = np.random.default_rng(3)
    for _ in range(300):
        n_docs, best = int(rng.integers(1, 60)), int(rng.integers(1, 6))
        matrix = rng.integers(1, 9, (rng.integers(1, 5), n_docs)) * (rng.random(n_docs) < 0.6)
        lists = []
        for row in matrix:
            held = np.flatnonzero(row)
            held = held[np.argsort(-row[held], kind="stable")]
            lists.append((held, row[held]))
        at, scores = ranked_search.best_of_lists(lists, n_docs, best)
        totals = matrix.sum(axis=0)
        least = max(1, sorted(totals)[-best] if n_docs >= best else 1)
        assert dict(zip(at.tolist(), scores.tolist())) == {i: t for i, t in enumerate(totals.tolist()) if t >= least}
