import os

import pytest
from tokenizers import Tokenizer

from jobtally.llm.token_counts import count_tokens, lines

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["One line\nand another,\n\n  indented   wide\n", "ñandú 日本語\n🙂 end", "", None, "\n", "no break"]


@pytest.mark.parametrize("rule", ["first", "last", "share"])
def test_counts_match_the_tokenizer_offsets(spark, rule):
    bpe = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "0 AS start")
    got = {}
    for r in count_tokens(docs, FOLDER, rule).collect():
        got.setdefault(r.doc_id, {})[(r.start, r.end)] = r.n_tokens
    for doc_id, text in enumerate(TEXTS):
        text = text or ""
        spans = bpe.encode(text, add_special_tokens=False).offsets
        assert sum(got[doc_id].values()) == pytest.approx(len(spans))
        assert list(got[doc_id]) == list(dict.fromkeys(lines(text)))
        if rule != "share" and text.isascii():
            place = (lambda a, b: a) if rule == "first" else (lambda a, b: b - 1)
            for (start, end), n in got[doc_id].items():
                assert n == sum(start <= place(a, b) < end for a, b in spans)


def test_spans_may_overlap_and_share_tokens(spark):
    docs = spark.createDataFrame([(1, "abcdefgh")], "doc_id long, text string")
    whole, left, right = [r.n_tokens for r in count_tokens(docs, FOLDER, "share", lambda t: [(0, 8), (0, 3), (3, 8)]).orderBy("part").collect()]
    assert left + right == pytest.approx(whole) and 0 < left < whole
