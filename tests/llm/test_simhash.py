import random

import numpy as np
import xxhash

from jobtally.llm.components import connected_components
from jobtally.llm.simhash import drop_near_duplicates, fingerprint, linked, simhash_components, simhash_links


def plain_components(pairs, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(3)
    pairs = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(5, 5)]
    pairs += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    want = plain_components(pairs, {x for p in pairs for x in p})
    assert got == {n: c for n, c in want.items() if n != 5}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "Alpha beta\tGAMMA delta\x0bepsilon zeta".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert fingerprint("Alpha beta\tGAMMA delta\x0bepsilon zeta".encode(), 4) % 2 ** 64 == want
    assert fingerprint(b"Two words", 4) % 2 ** 64 == xxhash.xxh64_intdigest(b"two words", 42)
    assert fingerprint(None, 4) == fingerprint(b" \n", 4) == 0


def test_links_match_brute_force_over_many_tiles(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-2 ** 63, 2 ** 63, 120)
    values = {int(x) for x in base}
    for x in base:
        for _ in range(6):
            flips = rng.choice(64, rng.integers(1, 7), replace=False)
            values.add(int(np.int64(x) ^ np.bitwise_xor.reduce(np.left_shift(np.int64(1), flips.astype(np.int64)))))
    values = sorted(values)
    pairs = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if ((a ^ b) % 2 ** 64).bit_count() <= 4]
    want = plain_components(pairs, values)
    got = {v: v for v in values}
    links = simhash_links(spark.createDataFrame([(v,) for v in values], "simhash long"), 4, tile=50)
    got |= {r.node: r.component for r in connected_components(links).collect()}
    assert got == want
    a, b = linked(np.array([1, 3, 2 ** 40]), None, 4)
    assert sorted(zip(a.tolist(), b.tolist())) == [(3, 1), (2 ** 40, 1)]


def test_documents_with_odd_rows(spark):
    text = " ".join(f"word{k}" for k in range(400))
    rows = [(5, text, "x"), (3, text + " tail", "x"), (9, text.upper(), "y"), (4, None, "z"), (6, "", None),
            (8, "other words altogether here now", "z"), (8, "other words altogether here now", "z"), (None, "no id", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted(simhash_components(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert [(r.doc_id, r.component_id) for r in got] == [(3, 3), (4, 4), (5, 3), (6, 4), (8, 8), (8, 8), (9, 3), (None, None)]
    assert got[1].fingerprint == "0" * 16
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [3, 4, 8, 8]
    assert simhash_components(docs.limit(0)).count() == 0
