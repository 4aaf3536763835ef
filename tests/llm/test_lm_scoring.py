import math
import os
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import zstandard

from jobtally.llm import lm_scoring
from jobtally.llm.attention import STEP, WINDOW, CausalAttention, windows
from jobtally.llm.lm_scoring import score_documents
from jobtally.llm.subwords import SubwordEncoder
from jobtally.llm.tables import map_texts, read_table

FOLDER = os.environ["TOKENIZER_DIR"]


def test_each_id_is_scored_once_with_what_precedes_it():
    for size in (1, 2, STEP, WINDOW - 1, WINDOW, WINDOW + 1, WINDOW + STEP, 500):
        ids = np.arange(1, size + 1)
        inputs, targets, weights = windows(ids, 0)
        assert sorted(targets[weights]) == ids.tolist() and (inputs[weights] == targets[weights] - 1).all()


def test_predictions_ignore_what_follows():
    model = CausalAttention(20, 5)
    inputs = np.random.default_rng(0).integers(0, 20, (2, WINDOW))
    inputs[1, :10] = inputs[0, :10]
    logits = model.forward(inputs)[0]
    assert np.allclose(logits[0, :10], logits[1, :10], atol=1e-5) and not np.allclose(logits[0, 10:], logits[1, 10:], atol=1e-2)


def test_later_places_can_be_scored_alone():
    model, rng = CausalAttention(20, 5), np.random.default_rng(2)
    inputs, classes = rng.integers(0, 20, (3, WINDOW)), rng.integers(0, 5, (3, WINDOW))
    assert np.allclose(model.log_probability(inputs, classes, 8), model.log_probability(inputs, classes)[:, 8:], atol=1e-5)


def test_large_weights_neither_overflow_nor_let_later_places_count():
    model, rng = CausalAttention(20, 5), np.random.default_rng(2)
    model.p["query"] *= 1e4
    model.p["out"] *= 1e3
    inputs, classes = rng.integers(0, 20, (2, WINDOW)), np.zeros((2, WINDOW), int)
    inputs[1, :10] = inputs[0, :10]
    chance = model.log_probability(inputs, classes)
    assert np.isfinite(chance).all() and np.allclose(chance[0, :10], chance[1, :10], rtol=1e-4, atol=0.01)


def test_texts_encoded_together_get_the_ids_of_each_alone():
    bpe = SubwordEncoder(FOLDER)
    texts = ["", " ", "a", " a", "a ", "a  b", "the cat\n sat on the\tmat", "x <|endoftext|> the", "é the é", "don't 12 3\n\nthe", "two dogs", "all dogs"]
    encoded = []
    bpe._fast, fast = SimpleNamespace(encode_ordinary=lambda text: encoded.append(text) or fast.encode_ordinary(text)), bpe._fast
    together = bpe.encode_texts(texts)
    assert sum(text.count(" dogs") for text in encoded) == 1
    assert [ids.tolist() for ids in together] == [bpe.encode(text).tolist() for text in texts] and bpe.encode_texts([]) == []


def test_words_are_split_at_white_space_of_ascii():
    texts = [None, b"", b" \n", b" A\tb\x0bC\x0c\xc3\x84 \xff x\x00y\x1cz\xc2\x85 "]
    assert [words or [] for words in lm_scoring._words(texts).to_pylist()] == [(text or b"").lower().split() for text in texts]


def test_gradient_matches_differences():
    model, rng = CausalAttention(9, 4), np.random.default_rng(1)
    model.p = {n: v.astype(float) for n, v in model.p.items()}
    inputs, classes, weights = rng.integers(0, 9, (2, WINDOW)), rng.integers(0, 4, (2, WINDOW)), rng.random((2, WINDOW)) < 0.7
    loss = lambda: -(model.log_probability(inputs, classes) * weights).sum() / weights.sum()
    for name, slope in model.gradient(inputs, classes, weights).items():
        if name != "embed":
            place, old = (0,) * slope.ndim, model.p[name][(0,) * slope.ndim]
            model.p[name][place] = old + 1e-5
            up = loss()
            model.p[name][place] = old - 1e-5
            assert abs((up - loss()) / 2e-5 - slope[place]) < 1e-5
            model.p[name][place] = old


def test_base_score_is_exact_and_the_model_scores_every_text(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    odd = spark.createDataFrame([(10 ** 6, None), (10 ** 6 + 1, "")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").union(odd)
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [None] for r in docs.collect()}
    held = lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    counts = Counter(w for doc_id, words in texts.items() if not held(doc_id) for w in words)
    total = sum(counts.values())
    got = {r.doc_id: r for r in score_documents(docs, FOLDER).collect()}
    assert got.keys() == texts.keys()
    for doc_id, words in texts.items():
        r = got[doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(doc_id), len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
        assert r.score < 0


def test_held_out_texts_gain_from_all_others_whatever_the_start(spark, data_root, monkeypatch):
    monkeypatch.setattr(lm_scoring, "START_DOCS", 30)  # of about 1,000; these alone give 2.2 times the yardstick's loss
    unseen = score_documents(read_table(spark, f"{data_root}/sf0.01", "documents"), FOLDER).where("held_out").collect()
    assert sum(r.score for r in unseen) > 1.3 * sum(r.base_score for r in unseen)


def test_scoring_holds_few_texts_in_memory():
    model, classes, rng = CausalAttention(50, 5), np.arange(50) % 5, np.random.default_rng(0)
    texts = [rng.integers(1, 50, size).astype(np.uint16) for size in [*rng.integers(0, 200, 1500), *[400_000] * 12]]
    batch = pa.RecordBatch.from_pydict({"ids": [zstandard.compress(ids.tobytes()) for ids in texts]})
    score = lambda rows: lm_scoring._text_scores(rows, 0, model, classes, np.zeros(50))
    tracemalloc.start()
    scores = score(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6  # all of them at once take 265 MB
    assert len(scores) == len(texts) and all(np.isclose(scores[k], score(batch.slice(k, 1))[0]) for k in (0, 999, 1000, 1499, 1500, 1511))


def test_texts_are_handed_out_a_few_at_a_time(spark):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(25)], "doc_id long, text string").coalesce(1)
    produce = lambda texts, ids: {"doc_id": ids, "text": texts, "n": [len(texts)] * len(texts)}
    rows = map_texts(docs, produce, "doc_id long, text binary, n long", at_once=10).collect()
    assert sorted((r.doc_id, bytes(r.text).decode()) for r in rows) == [(k, f"text {k}") for k in range(25)] and max(r.n for r in rows) <= 10


def test_the_model_learns_to_look_back():
    rng = np.random.default_rng(3)
    ids = rng.integers(1, 9, (3000, WINDOW + 1))
    ids[:, 4::2] = ids[:, 3::2][:, :ids[:, 4::2].shape[1]]  # every other id repeats the one before it
    model, none = CausalAttention(9, 9), np.ones((3000, WINDOW), bool)
    model.train(ids[:2500, :-1], ids[:2500, 1:], none[:2500], steps=300)
    chance = model.log_probability(ids[2500:, :-1], ids[2500:, 1:])
    assert np.exp(chance[:, 3::2].mean()) > 0.8 and np.exp(chance[:, 4::2].mean()) < 0.2
