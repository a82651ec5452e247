import os
import random
import zlib

import numpy as np

from oplabel.llm import quality_model
from oplabel.llm.quality_model import classify, document_quality, feature_counts, score, train


def test_held_out_documents_are_told_apart(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = document_quality(spark, tables).collect()
    assert len(rows) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.score >= 0.3) for r in rows)
    judged = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = [s for s, y in judged if y == 1], [s for s, y in judged if y == 0]
    assert np.mean([g > b for g in good for b in bad]) > 0.9


def test_block_size_does_not_change_features(monkeypatch):
    rng = random.Random(4)
    text = " ".join("".join(rng.choices("abcdé!", k=rng.randint(1, 9))) for _ in range(500))
    whole = feature_counts(text)
    monkeypatch.setattr(quality_model, "BLOCK_BYTES", 64)
    parts = feature_counts(text)
    inside = lambda f: {b: c for b, c in zip(*f)}
    changed = {b for b in {*inside(whole), *inside(parts)} if inside(whole).get(b) != inside(parts).get(b)}
    assert len(changed) <= 2  # only the pairs of words that lie on either side of a cut


def test_odd_rows_are_scored(spark, make_documents, odd_rows):
    labels = spark.createDataFrame([(4, 1, 0), (4, 1, 0), (7, 0, 0), (8, None, None), (None, 1, 1), (99, 1, 0)], "doc_id long, quality int, text int")
    got = classify(make_documents(odd_rows), labels).collect()
    assert len(got) == len(odd_rows) and all(0 <= r.score <= 1 for r in got)
    unlearned = classify(make_documents(odd_rows), labels.limit(0)).collect()
    assert {r.score for r in unlearned} == {0.5}
    assert classify(make_documents([]), labels).collect() == []
    assert score("", train([])) == 0.5
