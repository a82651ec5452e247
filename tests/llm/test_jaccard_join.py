import random
import re

import numpy as np

from oplabel.llm.jaccard_join import link_similar, set_key, shingles, signatures, sketch


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    """The smallest id reachable by links, by comparing all pairs."""
    sets = [plain_set(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    first = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            first[find(i)] = min(first.get(find(i), doc_id), doc_id)
    return [(doc_id, len(s), first.get(find(i))) for i, ((doc_id, _), s) in enumerate(zip(rows, sets))]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_similar_sets_share_a_signature_and_sketches_bound_their_difference():
    rng = np.random.default_rng(3)
    for n in [*range(1, 80), *range(80, 3000, 97)]:
        for _ in range(6):
            a = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
            removed = int(rng.integers(0, n // 5 + 1))
            most_added = int((n - removed) / 0.8 - n)
            b = np.unique(np.append(a[removed:] if removed else a, rng.integers(0, 2**64, max(0, most_added), dtype=np.uint64)))
            common = len(np.intersect1d(a, b))
            if 100 * common < 80 * (len(a) + len(b) - common):
                continue
            assert len(np.intersect1d(signatures(a), signatures(b))), n
            if len(sketch(a)) == len(sketch(b)):
                flips = np.frombuffer(sketch(a), np.uint8) ^ np.frombuffer(sketch(b), np.uint8)
                assert np.bitwise_count(flips).sum() <= len(a) + len(b) - 2 * common


def test_shingles_are_those_of_a_plain_split():
    texts = ["", " ", "a", "A b\tC d", "a b c d E f a b c d e", "É é x\x1cy z w v", "a b c d e " * 9, "ab c d e f", "a bc d e f"]
    for text in texts:
        assert len(shingles(text)) == len(plain_set(text))
    assert set_key(shingles("A b c d e f")) == set_key(shingles("a  b c\nd e F")) != set_key(shingles("a b c d e g"))


def test_components_equal_those_of_comparing_all_pairs(make_documents, odd_rows):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [r for r in odd_rows if r[0] not in (None, 15)]
    base = rng.choices(vocabulary, k=120)
    passage = rng.choices(vocabulary, k=40)
    for i in range(100, 220):  # one large group of near copies, some of them linked only through others
        rows.append((i, " ".join(edited(rng, base, rng.randrange(5)))))
    for i in range(220, 320):  # a passage that unrelated documents share
        rows.append((i, " ".join(rng.choices(vocabulary, k=rng.randrange(20, 90)) + passage)))
    for i in range(320, 420):  # small groups of any size
        seed = random.Random(i // 4)
        rows.append((i, " ".join(edited(rng, [f"s{seed.randrange(5000)}" for _ in range(seed.randrange(3, 400))], rng.randrange(3)))))
    rows.append((None, " ".join(base)))
    got = link_similar(make_documents(rows)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(components(rows), key=repr)
    in_small_blocks = link_similar(make_documents(rows), block_bytes=1 << 18).collect()
    assert sorted(map(tuple, in_small_blocks), key=repr) == sorted(map(tuple, got), key=repr)


def test_empty_table_and_repeated_rows(make_documents):
    assert link_similar(make_documents([])).collect() == []
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (3, "other words"), (None, None)]
    assert sorted(map(tuple, link_similar(make_documents(rows)).collect()), key=repr) == [(3, 1, 3), (3, 2, 3), (3, 2, 3), (None, 0, None)]
