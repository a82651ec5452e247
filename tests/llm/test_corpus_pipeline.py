import os
import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from oplabel.sources.storage import write_snapshot


def test_stages_keep_sound_documents_and_drop_the_rest(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_snapshot(stage(spark, docs, tables))
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})
    good, unique, apart, mixed = kept
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in good.items()}
    assert set(normal[i] for i in unique) == set(normal.values()) and len(unique) == len(set(normal.values()))
    assert 0.8 * len(unique) < len(apart) < len(unique) and 0 < len(mixed) < len(apart)
    sequences = defaultdict(int)
    ids = set()
    for r in corpus_pipeline.pack_sequences(spark, docs, tables).collect():
        sequences[r.sequence_id] += len(r.ids)
        ids.add(r.doc_id)
    assert ids == set(mixed) and max(sequences.values()) <= 2048


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=lambda f: f.__name__)
def test_odd_and_empty_tables(spark, make_documents, odd_rows, data_dir, stage):
    tables = os.path.join(data_dir, "odd")
    docs = make_documents(odd_rows)
    out = stage(spark, docs, tables).collect()
    assert len(out) > 0
    if stage is corpus_pipeline.keep_one_of_equal_texts:
        normal = [re.sub(r"\s+", " ", r.text or "") for r in out]
        assert len(normal) == len(set(normal))
    assert stage(spark, docs.limit(0), tables).collect() == []


def test_every_row_has_a_verdict_of_its_own_whatever_its_id(spark, data_dir):
    rows = [(1, "a b"), (None, "a b"), (5, "a  b"), (None, "c d"), (5, "e f"), (5, "e f"), (7, None), (None, ""), (2, "c\td")]
    docs = spark.createDataFrame([(i, t, None, "s", 3, 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, Row_Number int")
    unique = corpus_pipeline.keep_one_of_equal_texts(spark, docs, "")
    assert unique.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in unique.collect()) == [(1, "a b"), (2, "c\td"), (5, "e f"), (7, None)]
    similar = corpus_pipeline.keep_one_of_similar_texts(spark, docs, "").collect()
    assert Counter(re.sub(r"\s+", " ", r.text or "") for r in similar) == {"a b": 1, "c d": 1, "e f": 1, "": 2}
    good = Counter(r.text for r in corpus_pipeline.keep_good_texts(spark, docs, os.path.join(data_dir, "sf0.001")).collect())
    assert all(n == Counter(t for _, t in rows)[text] for text, n in good.items())


def test_packed_sequences_keep_all_limits(spark, make_documents, odd_rows):
    packed = defaultdict(list)
    for r in corpus_pipeline.pack_sequences(spark, make_documents(odd_rows + [(i, "short") for i in range(100, 200)]), "").collect():
        packed[r.sequence_id].append(len(r.ids))
    assert all(len(s) <= 16 and sum(s) <= 2048 and sum(n * n for n in s) <= 2048**2 * 3 // 4 for s in packed.values())
    assert max(map(len, packed.values())) == 16
