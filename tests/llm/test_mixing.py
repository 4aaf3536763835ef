import random
from collections import Counter, defaultdict

import pytest

from jobtally.llm.mixing import emit_copies, plan_copies, sized, source_sizes, targets


def shared(sizes, weights, most):
    """Targets by sharing out again and again what full sources can't take."""
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        weight = sum(w for s, w in weights.items() if s not in full)
        found = {s: most * sizes[s] if s in full else left * w / weight for s, w in weights.items()}
        over = {s for s in sizes if found[s] > most * sizes[s] + 1e-9}
        if not over:
            return found
        full |= over


@pytest.mark.parametrize("seed", range(6))
def test_targets_share_the_total_within_limits(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{k}": rng.choice([0, 1, 10, 100, 5000]) + rng.randrange(9) for k in range(rng.randrange(1, 12))}
    weights = {s: rng.randrange(1, 4) for s in sizes}
    rows = [(s, sizes[s], weights[s]) for s in sizes]
    got = {r.source: r.target for r in targets(spark.createDataFrame(rows, "source string, source_size long, weight int"), 3).collect()}
    assert got == pytest.approx(shared(sizes, weights, 3))


def test_copies_come_near_the_target_and_rerun_alike(spark):
    rng = random.Random(1)
    rows = [(k, rng.choice(["big"] * 6 + ["small", None]), " ".join(["w"] * rng.randrange(1, 60))) for k in range(6000)]
    rows += [(-1, "none", None), (-2, "none", ""), (None, "big", "a b"), (5, "big", "twice"), (5, "big", "twice")]
    docs = sized(spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 AS size", "2 AS copies"))
    sources = source_sizes(docs).selectExpr("*", "1 AS weight")
    shares = targets(sources, 3).checkpoint()
    planned = plan_copies(docs, shares).collect()
    again = plan_copies(docs.repartition(7), shares).collect()
    assert Counter((r.doc_id, r.text, r.copies) for r in planned) == Counter((r.doc_id, r.text, r.copies) for r in again)
    assert len(planned) == len(rows) and all(r.size == len((r.text or "").split()) and 0 <= r.copies <= 3 for r in planned)
    taken = defaultdict(int)
    for r in planned:
        taken[r.source] += r.size * r.copies
    for r in planned:
        assert taken[r.source] == pytest.approx(r.target, rel=0.05)
    emitted = Counter(r.doc_id for r in emit_copies(plan_copies(docs, shares)).collect())
    wanted = Counter()
    for r in planned:
        wanted[r.doc_id] += r.copies
    assert emitted == +wanted


def test_empty_table(spark):
    docs = sized(spark.createDataFrame([], "doc_id long, source string, text string"))
    shares = targets(source_sizes(docs).selectExpr("*", "1 AS weight"), 3)
    assert plan_copies(docs, shares).count() == 0
