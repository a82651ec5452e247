"""Each job over a folder of tables gives every row its result, on tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from oplabel.llm import chat, exact_dedup, jaccard_join, licences, packing, quality_rules, source_mix, warc


@pytest.fixture(scope="module")
def count(spark, odd_dir):
    return lambda table: spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet")).count()


@pytest.mark.parametrize("job, table", [
    (quality_rules.quality_verdicts, "documents"), (licences.document_licences, "documents"),
    (exact_dedup.exact_copies, "documents"), (jaccard_join.similar_documents, "documents"), (warc.archived_pages, "pages"),
])
def test_every_row_has_a_result(spark, odd_dir, count, job, table):
    assert job(spark, odd_dir).count() == count(table) > 0


def test_exact_copies_are_near_copies_too(spark, odd_dir):
    near = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(spark, odd_dir).collect() if r.n_shingles}
    copies = [r for r in exact_dedup.exact_copies(spark, odd_dir).filter("not kept").collect() if r.doc_id in near]
    assert copies and all(near[r.doc_id] == near[r.keep_id] for r in copies)


def test_sequences_hold_their_pieces_without_gaps(spark, odd_dir, count):
    pieces = packing.packed_documents(spark, odd_dir).collect()
    assert len({r.doc_id for r in pieces}) == count("documents")
    ends: dict = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_revisits_name_a_response_with_their_payload(spark, odd_dir):
    pages = warc.archived_pages(spark, odd_dir).collect()
    responses = {r.page_id: r.payload_digest for r in pages if r.record_type == "response"}
    assert all(responses[r.refers_to] == r.payload_digest for r in pages if r.record_type == "revisit")


def test_mixtures_and_conversations_are_not_empty(spark, odd_dir):
    assert source_mix.mixed_documents(spark, odd_dir).count() > 0
    assert chat.training_conversations(spark, odd_dir).count() > 0
