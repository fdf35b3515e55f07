"""Fingerprints and groups against a slow, literal version on made-up documents."""

import random

import pytest
from xxhash import xxh64_intdigest

from ticklake.llm.components import component_roots
from ticklake.llm.simhash import fingerprint_links, near_duplicates, simhash


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def roots_by_search(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    base = [[f"w{rng.randint(0, 500)}" for _ in range(300)] for _ in range(6)]
    docs = [(i, None) for i in (900, 901)] + [(902, ""), (903, " \t"), (904, "Two words"), (905, "TWO  WORDS"), (906, "É x y z")]
    for i in range(70):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(300)] = "changed"
        docs.append((2000 - i * 3, " ".join(words)))
    frame = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, fingerprint int")
    got = {r.doc_id: (r.fingerprint & 2**64 - 1, r.component_id) for r in near_duplicates(frame).collect()}
    prints = {i: slow_fingerprint(t) for i, t in docs}
    root = roots_by_search(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert got == {i: (prints[i], root[i]) for i in prints}
    assert len(set(root.values())) < len(root) - 20


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_no_link_is_lost(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, -1, 2**63 - 1, -(2**63)}
    for _ in range(4):
        seed = rng.getrandbits(63)
        prints |= {seed ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 3))) for _ in range(12)}
    prints = sorted(prints)
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    near = lambda a, b: ((a ^ b) & 2**64 - 1).bit_count() <= max_bits
    links = fingerprint_links(frame, max_bits)
    assert all(near(a, b) for a, b in links.collect())
    got = {r.node: r.root for r in component_roots(links).collect()}
    assert {p: got.get(p, p) for p in prints} == roots_by_search(prints, near)


def test_long_chain_is_one_component(spark):
    nodes = list(range(60))
    random.Random(1).shuffle(nodes)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a int, b int")
    assert {(r.node, r.root) for r in component_roots(links).collect()} == {(n, 0) for n in range(1, 60)}


def test_missing_ids_and_empty_table(spark):
    rows = near_duplicates(spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "else")],
                                                 "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert simhash(" \n") == 0
