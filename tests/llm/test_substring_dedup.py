import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtally.llm import substring_dedup
from jobtally.llm.substring_dedup import LENGTH, remove_repeated_passages
from jobtally.llm.suffix_sort import shared_prefixes


def plain(rows):
    """Expected bytes and runs by comparing every string with those of all smaller ids."""
    seen, found = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        strings = [data[k:k + LENGTH] for k in range(len(data) - LENGTH + 1)]
        gone = np.zeros(len(data) + 1, bool)
        for k, string in enumerate(strings):
            if string in seen:
                gone[k:k + LENGTH] = True
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if data else 0
        found[doc_id] = (len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone) if not g))
        seen |= set(strings)
    return found


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"ab" * 20, b"a" * 30, b"xyz" * 12]), min_size=12, max_size=40))
def test_shared_prefixes_match_brute_force(parts):
    data = b"".join(parts) + b"." * 30
    starts = np.arange(0, len(data) - 30)
    want = {}
    for k, start in enumerate(starts):
        want.setdefault(data[start:start + 30], []).append(k)
    got = shared_prefixes(data, starts, 30, shallow=8)
    assert [sorted(x) for x in got] == [want[s] for s in sorted(want) if len(want[s]) > 1]


def test_removed_bytes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "TEXT_AT_ONCE", 300)  # long texts come in parts
    monkeypatch.setattr(substring_dedup, "SHARD_TEXT", 5_000)
    rng = random.Random(12)
    word = lambda: rng.choice(["lorem", "ipsum", "ñandú", "日本", "x"]) + str(rng.randrange(300))
    passages = [" ".join(word() for _ in range(rng.choice([6, 12, 40]))) for _ in range(12)] + ["ha" * 90, "=" * 200]
    rows = [(k * 7 % 101, " ".join(rng.choice(passages) if rng.random() < 0.3 else word() for _ in range(rng.randrange(0, 40)))) for k in range(101)]
    rows += [(200, rows[3][1]), (201, None), (202, ""), (203, passages[0][:49]), (204, rows[5][1][3:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("*", "'x' AS span")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(docs).collect()}
    assert got == plain(rows)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    text = "a passage that is certainly longer than fifty bytes in all"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "so: " + text)], "doc_id int, text string")
    got = sorted((r.doc_id or 0, r.n_removed, r.n_spans) for r in remove_repeated_passages(docs).collect())
    assert got == [(0, 0, 0), (1, 0, 0), (1, 0, 0), (2, len(text), 1)]


def test_parts_of_a_long_text_hold_each_string_once(monkeypatch):
    monkeypatch.setattr(substring_dedup, "TEXT_AT_ONCE", 64)
    text = bytes(range(256)) * 3
    for size in (0, 10, 49, 50, 113, 114, 163, 164, 700):
        parts = [p for taken in substring_dedup._portions([text[:size]]) for p in taken]
        starts = [offset + k for _, offset, part in parts for k in range(len(part) - LENGTH + 1)]
        assert starts == list(range(size - LENGTH + 1))


def test_stretches_that_share_a_string_may_share_one(monkeypatch):
    monkeypatch.setattr(substring_dedup, "COMPARED_AT_ONCE", 7)
    rng = random.Random(13)
    for letters in ("ab", "abcdefghij"):
        pieces = ["".join(rng.choice(letters) for _ in range(60)) for _ in range(4)] + ["ab" * 40]
        texts = ["".join(rng.choice([rng.choice(letters) * rng.randrange(30), rng.choice(pieces)]) for _ in range(9)).encode() for _ in range(12)]
        joined, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
        starts, stops, marks = substring_dedup.stretches(joined, ends)
        rows = [joined[a:b] for a, b in zip(starts, stops)]
        held = {}
        for k, row in enumerate(rows):
            for place in range(len(row) - LENGTH + 1):
                held.setdefault(row[place:place + LENGTH], set()).add(k)
        sharing = {k for owners in held.values() if len(owners) > 1 for k in owners}
        assert sharing and substring_dedup.may_share(rows)[list(sharing)].all()
