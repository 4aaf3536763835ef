import hashlib
import random

import pytest
from pyspark.sql import functions as F

from jobtally.llm.merkle import build_manifest, fold, folded_root, levels, runs, sweep_down, sweep_up

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Root of a list of digests, by plain recursion, and the proof of each."""
    if len(nodes) <= 1:
        return (nodes or [None])[0], [""] * len(nodes)
    groups = [nodes[k:k + 3] for k in range(0, len(nodes), 3)]
    root, above = climb([sha("".join(g)) for g in groups])
    return root, [f"{''.join(g[:k])},{''.join(g[k + 1:])};{above[n]}" for n, g in enumerate(groups) for k in range(len(g))]


def expected(rows):
    """Proof, subroot and root of every row, keyed by the row's leaf."""
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    made = {s: climb([d for *_, d in sorted(trees[s])]) for s in order}
    root, tops = climb([made[s][0] for s in order])
    return {(d, proof + top, made[s][0], root) for s, top in zip(order, tops)
            for (*_, d), proof in zip(sorted(trees[s]), made[s][1])}


@pytest.mark.parametrize("width", [1, 2, 3, 4, 9, 10, 28, 100])
def test_sweeps_equal_recursion(width):
    digests = [sha(str(k)) for k in range(width)]
    below = runs(width, levels(width))
    known = sweep_up(digests, below)
    root, proofs = climb(digests)
    assert known[-1] == root and sweep_down(known, below, "") == proofs
    assert all(fold(d, p) == root for d, p in zip(digests, proofs))


@pytest.mark.parametrize("height", [1, 2, 8])
def test_manifest_equals_recursion_over_whole_trees(spark, height):
    rng = random.Random(height)
    sources = ["a", "Z", "é", "\U0001f600", "￮", "", None, "one"]
    rows = [(k, rng.choice(sources[:7] + ["a"] * 5), rng.choice(["en", None]), rng.choice([3, None]), f"text {k}\n") for k in range(60)]
    rows += [(60, "one", "en", 0, ""), (None, "a", None, None, None), (None, "a", "en", 1, "x"), (7, "a", "en", 1, "again"), (7, "a", "en", 1, "again")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS tree", "'y' AS proof", "0 AS place").repartition(5)
    got = build_manifest(docs, found=F.when(F.col("doc_id") == 3, F.lit("changed")).otherwise(F.col("text")), height=height)
    got = got.withColumn("folded", folded_root("found_leaf")).collect()
    assert len(got) == len(rows)
    assert {(r.leaf, r.proof, r.subroot, r.root) for r in got} == expected(rows)
    assert [r.doc_id for r in got if r.folded != r.root] == [3]


def test_empty_table(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
