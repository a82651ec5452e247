import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from oplabel.llm.packing import Capacity, cut, encode, pack, plan_sequences


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_tokenizers_library(tokenizer):
    rng = random.Random(3)
    alphabet = list("ab Z9é🙂\n\t\r '!# ​\x00ß中") + ["<|endoftext|>", "'ll", "  ", " "]
    texts = ["", " " * 5000, "x" * 20_000, "\n" * 999 + "a"] + ["".join(rng.choices(alphabet, k=60)) for _ in range(300)]
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text, os.environ["TOKENIZER_DIR"]).tolist() == [*ids, 0], repr(text[:80])


def contents(counts, runs, capacity):
    """The (offset, length) pieces of every sequence, each length placed exactly as often as it occurs."""
    bins, placed = defaultdict(list), Counter()
    ends = {}
    for run in sorted(runs):
        ends.setdefault(run.length, []).append(run.rank)
    for length, starts in ends.items():
        starts.append(counts[length])
    for run in runs:
        starts = ends[run.length]
        for k in range(starts[starts.index(run.rank) + 1] - run.rank):
            bins[run.sequence + k].append((run.offset, run.length))
            placed[run.length] += 1
    assert placed == Counter(counts)
    return bins


@pytest.mark.parametrize("capacity", [Capacity(100), Capacity(100, documents=3), Capacity(100, attention=5000), Capacity(100, 4, 4000)])
def test_plans_respect_every_capacity_and_leave_no_gap(capacity):
    rng = random.Random(7)
    for size in (0, 1, 40, 3000):
        counts = Counter(rng.randint(1, capacity.longest_piece()) for _ in range(size))
        n, runs = plan_sequences(counts, capacity)
        bins = contents(counts, runs, capacity)
        assert len(bins) == n
        for pieces in bins.values():
            pieces.sort()
            assert [offset for offset, _ in pieces] == np.cumsum([0, *(length for _, length in pieces)])[:-1].tolist()
            need = np.array([[length, 1, length**2] for _, length in pieces]).sum(axis=0)
            assert (need <= capacity.vector()).all()
        if capacity == Capacity(100) and size == 3000:
            assert n <= 1.03 * -(-sum(k * v for k, v in counts.items()) // 100)


def test_packed_rows_hold_every_token_once(make_documents, odd_rows, tokenizer):
    rows = pack(make_documents(odd_rows), capacity=Capacity(512)).collect()
    by_sequence, by_document = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_document[r.doc_id].append((r.start, r.piece, r.ids))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512
    for doc_id, text in odd_rows:
        if doc_id not in (None, 15):
            ids = [i for _, _, part in sorted(by_document[doc_id]) for i in part]
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert pack(make_documents([])).collect() == []


def test_only_long_documents_are_cut():
    assert cut(1, 8) == [(0, 1)] and cut(8, 8) == [(0, 8)] and cut(17, 8) == [(0, 1), (1, 8), (9, 8)]
    assert cut(16, 8) == [(0, 8), (8, 8)]
