import random
import re

from jobtally.llm.decontamination import benchmark_matches, benchmark_windows, candidate_starts, exact_matches


def split(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain(text, items, length):
    own, hit, found = split(text), set(), set()
    for item_id, item in items:
        terms = split(item)
        for k in range(max(1, len(terms) - length + 1) if terms else 0):
            window = terms[k:k + length]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def test_matches_equal_brute_force(spark):
    rng = random.Random(8)
    vocabulary = ["the", "of", "The", "a", "ñu", "x1", "日本", "rare", "word"]
    make = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(k, make(rng.randrange(1, 9))) for k in range(12)] + [(50, None), (51, " .. "), (3, "of the of the of the"), (60, "never seen here")]
    rows = [(k, make(rng.randrange(0, 60))) for k in range(60)]
    rows += [(100, items[0][1]), (101, None), (102, "!"), (103, "say " + items[2][1].upper() + " end")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string").selectExpr("*", "'x' AS items", "1 AS term")
    bench = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'y' AS doc_id")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_matches(docs, bench, 4).collect()}
    assert got == {doc_id: plain(text, items, 4) for doc_id, text in rows}
    assert benchmark_matches(docs.limit(0), bench, 4).count() == 0
    assert not benchmark_matches(docs, bench.limit(0), 4).where("contaminated or n_items > 0").count()


def test_proximity_allows_words_in_between(spark):
    docs = spark.createDataFrame([(1, "alpha beta gamma delta"), (2, "alpha beta so gamma then delta"), (3, "alpha gamma"),
                                  (4, "alpha beta and then a long way to gamma delta")], "doc_id long, text string")
    windows = benchmark_windows(spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string"))
    found = lambda slack: {r.doc_id for r in candidate_starts(docs, windows, slack).collect()}
    assert found(0) == {1} and found(2) == {1, 2}


def test_lightly_edited_passages_are_found(spark):
    # Made-up words: the item has i0 to i29, and each document edits it in another way.
    item = [f"i{k}" for k in range(30)]
    every = lambda n, edit: [w for k, word in enumerate(item) for w in (edit(word) if k % n == n - 1 else [word])]
    texts = {1: every(10, lambda w: ["new"]), 2: every(9, lambda w: [w, "more"]), 3: every(10, lambda w: []),
             4: every(4, lambda w: ["new"]), 5: item[1:10], 6: ["so", *item[:5], "x", *item[6:10]], 7: item, 8: item[::-1]}
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in texts.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "i1 i3")], "item_id long, text string")
    for rows in (docs, docs.where("doc_id in (1, 4)")):  # the second lacks every tenth word of the item
        got = {r.doc_id: (r["items"], r.edited_items) for r in benchmark_matches(rows, bench).collect()}
        want = {k: ([], ["1"]) for k in (1, 2, 3, 5, 6)} | {4: ([], []), 7: (["1"], []), 8: ([], [])}
        assert got == {k: want[k] for k in got} and len(got) == rows.count()


def test_texts_are_joined_before_they_are_split(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string").checkpoint()
    windows = benchmark_windows(spark.createDataFrame([(7, "a b")], "item_id long, text string")).checkpoint()
    plan = exact_matches(docs, windows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("split(") < plan.index("Join")
