import hashlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from raterlink.llm.components import connected_components
from raterlink.llm.near_duplicates import fingerprint_links, keep_one_per_group, near_duplicate_groups, near_pairs
from raterlink.llm.repeated_passages import remove_repeated_passages
from raterlink.llm.word_hashes import hash_runs, hash_words, smallest_in_window

SPACES = " \t\n\x0b\f\r"


def words_by_hand(text):
    return [w for w in "".join(" " if c in SPACES else c for c in text or "").split(" ") if w]


def groups_by_hand(ids, links):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


@pytest.fixture(scope="module")
def odd_docs():
    """Texts made up for the tests: copies, edited copies, shared passages and odd cases."""
    rng = np.random.default_rng(7)
    vocabulary = [f"w{i}" for i in range(400)] + ["é ß", "A,", "\x1c"]
    make = lambda n: [vocabulary[i] for i in rng.integers(0, len(vocabulary), n)]
    texts = [" ".join(make(int(n))) for n in rng.integers(1, 300, 60)]
    base, passage = make(400), make(50)
    for _ in range(25):
        copy = list(base)
        copy[int(rng.integers(0, 400))] = "edited"
        texts.append(" ".join(copy))
        texts.append(" ".join(make(20) + passage + make(30)))
    texts += [" ".join(base)] * 5 + [" ".join(passage[5:40]), " ".join(passage[:34]), "\n".join(base).upper()]
    texts += [None, "", " \n\t", "one", "one", "same " * 100, "loop de " * 40, "x" * 50_000, " ".join(make(40))]
    return [(i * 3 + 1, text) for i, text in enumerate(texts)]


def frame(spark, rows, more="int"):
    return spark.createDataFrame([(i, t, 1) for i, t in rows], f"doc_id long, text string, hash {more}").repartition(5)


def test_window_minimum_and_run_hashes():
    values = np.random.default_rng(1).integers(0, 50, 200).astype(np.uint64)
    for width in (1, 2, 28, 200):
        want = [i + int(np.argmin(values[i : i + width])) for i in range(201 - width)]
        assert smallest_in_window(values, width).tolist() == want
    hashes = hash_runs(hash_words([b"a", b"b", b"c", b"a", b"b", b"c", b"d"]), 3)
    assert hashes[0] == hashes[3] and len(set(hashes.tolist())) == 4


def test_components_match_union_find(spark):
    rng = np.random.default_rng(3)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 400, (230, 2))]
    links += [(1000 + i, 1001 + i) for i in range(40)] + [(5000, 5001 + i) for i in range(50)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links + [(None, 3)], "a long, b long"), "a", "b")
    want = {i: r for i, r in groups_by_hand({x for p in links for x in p}, links).items()
            if any(i in p and p[0] != p[1] for p in links)}
    assert dict(map(tuple, found.collect())) == want


def test_tree_finds_exactly_the_near_pairs():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 2**63, 2500).astype(np.uint64)
    for _ in range(3):
        prints[1000:] = prints[:1500] ^ (np.uint64(1) << rng.integers(0, 64, 1500).astype(np.uint64))
    found = {(a, b) for x, y in near_pairs(prints, 4) for a, b in zip(x.tolist(), y.tolist(), strict=True)}
    want = set(zip(*(x.tolist() for x in np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4)), strict=True))
    assert found | {(b, a) for a, b in found} == want


def test_links_connect_the_same_fingerprints_as_all_pairs(spark):
    rng = np.random.default_rng(11)
    prints = rng.integers(-(2**63), 2**63 - 1, 300)
    for flips in (1, 2, 4, 5, 3):
        near = prints[:150].copy()
        for _ in range(flips):
            near ^= (np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64)).view(np.int64)
        prints = np.unique(np.r_[prints, near])
    rows = [(int(p), i) for i, p in enumerate(prints)]
    links = fingerprint_links(spark.createDataFrame(rows, "fingerprint long, id long"), 4).collect()
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints) <= 4).tolist()
    assert groups_by_hand(range(len(prints)), links) == groups_by_hand(range(len(prints)), near)


def simhash_by_hand(text):
    words = words_by_hand("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, odd_docs):
    found = {r.doc_id: r for r in near_duplicate_groups(frame(spark, odd_docs)).collect()}
    prints = {i: simhash_by_hand(text) for i, text in odd_docs}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
    groups = groups_by_hand(prints, links)
    assert {i: r.component_id for i, r in found.items()} == groups
    kept = keep_one_per_group(frame(spark, odd_docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def removed_by_hand(docs, window):
    seen = Counter(tuple(w[i : i + window]) for w in docs.values() for i in range(len(w) - window + 1))
    kept = {}
    for doc_id, words in docs.items():
        gone = {i + k for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1
                for k in range(window)}
        kept[doc_id] = [w for i, w in enumerate(words) if i not in gone]
    return kept


@pytest.mark.parametrize("window", [35, 6])
def test_repeated_passages_match_brute_force(spark, odd_docs, window):
    docs = {i: words_by_hand(text) for i, text in odd_docs}
    kept = removed_by_hand(docs, window)
    found = remove_repeated_passages(frame(spark, odd_docs), window).collect()
    assert len(found) == len(docs)
    for row in found:
        words, rest = docs[row.doc_id], kept[row.doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(words) - len(rest))
        assert row.words_sha256 == hashlib.sha256(" ".join(words).encode()).digest()
        assert row.kept_text == (" ".join(rest) if len(rest) < len(words) else None)


def test_empty_tables(spark):
    none = frame(spark, [])
    assert near_duplicate_groups(none).count() == remove_repeated_passages(none).count() == 0
