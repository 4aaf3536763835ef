import random
from dataclasses import replace

import numpy as np

from jobtally.llm.cuckoo import CuckooFilter
from jobtally.llm.line_dedup import build_index, clean, delete, insert


def plain(rows):
    """Expected texts by brute force."""
    first = {}
    def key(line):
        return line.strip(" \t\n\r\x0b\x0c").lower()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(doc_id, first.get(key(line), doc_id))
    return {d: "\n".join(x for x in (t or "").split("\n") if len(key(x)) < 10 or first[key(x)] == d) for d, t in rows}


def texts(index, docs):
    return {r.doc_id: r.text or "" for r in clean(index, docs).collect()}


def test_filter_never_forgets_and_can_remove():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 2 ** 63, 40_000).astype(np.uint64))
    held = CuckooFilter(8_000)  # far too small, so that the overflow is used
    held.add(keys[:30_000])
    held = CuckooFilter.from_bytes(held.to_bytes())
    assert len(held.overflow) and held.maybe(keys[:30_000]).all()
    held.remove(keys[:2_000])
    assert held.maybe(keys[2_000:30_000]).all()
    roomy = CuckooFilter(30_000)
    roomy.add(keys[:30_000])
    assert roomy.maybe(keys[:30_000]).all() and roomy.maybe(keys[30_000:]).mean() < 0.01
    roomy.remove(keys[:30_000])
    assert not roomy.table.any()


def test_insert_delete_and_clean_match_brute_force(spark):
    rng = random.Random(2)
    lines = [f"a common line number {k}" for k in range(12)] + ["short", "", "  A COMMON line number 3\t", "äöüß ÄÖ"]
    rows = [(k, "\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 7))) if k % 9 else None) for k in range(60)]
    frame = lambda part: spark.createDataFrame(part, "doc_id long, text string").selectExpr("doc_id", "text", "1 AS n_lines", "'x' AS key")
    index = build_index(frame(rows[20:]), keys_per_shard=4)
    assert texts(index, frame(rows[20:])) == plain(rows[20:])
    index = insert(index, frame(rows[:20]))
    assert texts(index, frame(rows)) == plain(rows)
    gone = {0, 1, 2, 3, 30}
    index = delete(index, spark.createDataFrame([(k,) for k in gone], "doc_id long"))
    left = [r for r in rows if r[0] not in gone]
    assert texts(index, frame(left)) == plain(left)
    index = insert(index, frame([r for r in rows if r[0] in gone]))
    assert texts(index, frame(rows)) == plain(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "one line that repeats"), (1, "one line that repeats"), (None, "one line that repeats"),
                                  (2, "One Line that repeats\nrest")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in clean(build_index(docs), docs).collect())
    assert got == [(0, "one line that repeats", 1, 0), (1, "one line that repeats", 1, 0), (1, "one line that repeats", 1, 0), (2, "rest", 2, 1)]
    assert clean(build_index(docs.limit(0)), docs.limit(0)).count() == 0


def test_only_keys_that_a_filter_may_hold_are_looked_up(spark):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    index = build_index(frame([(k, f"the line with number {k}") for k in range(5, 300)]), keys_per_shard=100)
    more = frame([(k, f"the line with number {k + 200}") for k in range(5)] + [(1000, "a line that is new")])
    assert insert(index, more).counts.count() == 296
    # Filters that know nothing rule out every key, so that known ones are appended a second time.
    blind = replace(index, filters=index.filters.limit(0))
    assert insert(blind, more).counts.count() == 295 + 6
