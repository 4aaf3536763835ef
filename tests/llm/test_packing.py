import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobtally.llm.packing import pack, solve
from jobtally.llm.subwords import SubwordEncoder

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def bpe():
    return SubwordEncoder(FOLDER), Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.sampled_from(list("ab'sé1! \n\t 　ß|<>endoftx日"))))
def test_ids_equal_the_tokenizer(bpe, text):
    assert bpe[0].encode(text).tolist() == bpe[1].encode(text, add_special_tokens=False).ids
    text += " word  <|endoftext|> next"
    assert bpe[0].encode(text).tolist() == bpe[1].encode(text, add_special_tokens=False).ids


def fewest(items, capacity):
    """The least number of sequences, by trying every placement."""
    best = len(items)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(items):
            best = len(rooms)
            return
        for i in {r: i for i, r in enumerate(rooms) if r >= items[k]}.values():
            place(k + 1, rooms[:i] + [rooms[i] - items[k]] + rooms[i + 1:])
        place(k + 1, rooms + [capacity - items[k]])

    place(0, [])
    return best


def test_packing_is_complete_and_close_to_the_optimum():
    rng = random.Random(4)
    over = 0
    for _ in range(150):
        items = sorted((rng.randrange(1, 21) for _ in range(rng.randrange(1, 9))), reverse=True)
        packed = solve(np.bincount(items, minlength=21), 20)
        assert sorted((x for times, lengths in packed for _ in range(times) for x in lengths), reverse=True) == items
        assert all(sum(lengths) <= 20 for _, lengths in packed)
        over += sum(times for times, _ in packed) - fewest(items, 20)
    assert over <= 1
    counts = np.bincount(np.random.default_rng(1).integers(1, 1025, 300_000), minlength=1025)
    packed = solve(counts)
    total = sum(times for times, _ in packed)
    assert total <= 1.003 * -(-int(counts @ np.arange(1025)) // 1024)


def test_every_token_has_one_place(spark, bpe):
    rng = random.Random(5)
    rows = [(k, " ".join(rng.choice(["alpha", "be", "Gamma,", "ñandú"]) for _ in range(rng.choice([3, 40, 500, 2500])))) for k in range(40)]
    rows += [(100, None), (101, ""), (7, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS length", "0 AS rank")
    got = pack(docs, FOLDER).collect()
    tokens = {}
    for doc_id, text in rows[:42]:
        tokens[doc_id] = np.array(bpe[1].encode(text or "", add_special_tokens=False).ids + [2], "<u4")
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id in tokens and r.doc_id != 7:
            assert zlib.crc32(tokens[r.doc_id][r.start:r.start + r.length]) == r.ids_crc32
            assert r.piece == 0 or r.length == 1024
    for doc_id, ids in tokens.items():
        if doc_id != 7:
            assert sum(r.length for r in got if r.doc_id == doc_id) == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert sum(r.doc_id is None for r in got) == 1 and sum(r.doc_id == 7 for r in got) >= 2
    assert pack(docs.limit(0), FOLDER).count() == 0
