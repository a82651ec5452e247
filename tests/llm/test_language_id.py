import os
import zlib

import numpy as np
import pytest

from oplabel.llm import language_id as lid


def test_languages_of_held_out_texts_are_found(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").collect()}
    got = lid.document_languages(spark, tables).collect()
    assert len(got) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    unseen = [r for r in got if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in unseen) / len(unseen) > 0.98


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 40])
def test_codewords_differ_in_many_bits(n):
    code = lid.codewords(n)
    apart = [(code[i] != code[j]).sum() for i in range(n) for j in range(i)]
    assert code.shape[0] == n and min(apart, default=9) >= {2: 1, 4: 4, 5: 8}.get(n, 5)
    assert (np.abs(code.sum(axis=0)) < n).all()


def test_decoding_corrects_a_wrong_answer_and_flags_ties():
    code = lid.codewords(4)
    model = lid.Model(list("abcd"), code, np.eye(7), np.zeros(7), np.ones(code.shape))
    for language in range(4):
        for wrong in range(7):
            answers = 3.0 * code[language]
            answers[wrong] *= -1
            assert model.chances(answers[None]).argmax() == language
    tied = np.sort(model.chances(1.0 * (code[:1] + code[1:2]))[0])
    assert abs(tied[-1] - tied[-2]) < 1e-9


def test_long_texts_are_read_whole(monkeypatch):
    text = "The river of the Stadt été 12, ".encode() * 40
    whole = lid.features(text)
    monkeypatch.setattr(lid, "BLOCK_BYTES", 64)
    assert np.allclose(lid.features(text), whole)


def test_odd_and_empty_tables(spark, make_documents, odd_rows):
    rows = odd_rows + [(50, "12 34 !?"), (51, "ß")]
    docs = spark.createDataFrame([(i, t, "xx" if t and "e" in t else None) for i, t in rows], "doc_id long, text string, lang string")
    model = lid.train_on(docs)
    assert model.languages == ["xx"]
    got = lid.identify(docs, model).collect()
    expected = [(i, "xx" if any(map(str.isalpha, t or "")) else "und") for i, t in rows]
    assert sorted(((r.doc_id, r.lang_pred) for r in got), key=repr) == sorted(expected, key=repr)
    unlearned = lid.train_on(make_documents(rows))
    assert {(r.lang_pred, r.score) for r in lid.identify(make_documents(rows), unlearned).collect()} == {("und", 0.0)}
    assert lid.identify(make_documents([]), model).collect() == []
