import random
import re

from jobtally.llm.quality_rules import apply_quality_rules, measure


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    inside = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:k] for k, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside)


def test_counts_match_brute_force():
    rng = random.Random(9)
    for _ in range(400):
        text = "".join(rng.choice(["a", "b", "ñ", "日", " ", " ", "\n", "\t", "\x1c", "#", "|", "　", "a b a\n"]) for _ in range(rng.randrange(60)))
        assert measure(text.encode())[:5] == plain(text)
    assert measure(None)[:5] == measure(b"")[:5] == (0, 0, 0, 0, 0)


def test_limits_follow_the_group(spark):
    rng = random.Random(10)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    table = lambda n: " | ".join(word() for _ in range(n))
    prose = lambda n: " ".join(word() for _ in range(n))
    rows = [(k, prose(80), "en", "web") for k in range(300)] + [(1000 + k, table(80), "en", "tables") for k in range(300)]
    rows += [(5000, table(80), "en", "web"), (5001, prose(80), None, None), (5002, None, "en", "web"), (5003, "too short", "en", "web"),
             (5004, "one two three " * 40, "en", "web"), (5005, table(80), "en", "small"), (None, prose(60), "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 AS n_words")
    got = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    assert len(got) == len(rows) and all(got[k].kept for k in [*range(300), *range(1000, 1300), 5001, None])
    assert [(got[k].kept, got[k].base_failed) for k in range(5000, 5005) if k != 5001] == [(False, False), (False, True), (False, True), (False, True)]
    assert apply_quality_rules(docs.limit(0)).count() == 0
