"""Probability of whole texts under a language model trained on all texts that are not held out.

A causal self-attention model reads subword ids in overlapping windows and predicts the class of
the next subword; the subword within its class follows the corpus counts. So each text gets a
proper probability at the cost of a small output layer. A smoothed word-frequency score of the same
texts is given beside it as a yardstick.

The model starts from a small sample. Then tasks train copies of it on their share of the texts,
and the copies are averaged: each subword's embedding over the tasks that met it, by how often they
did, so that what only a few texts hold isn't diluted by all the others.
"""

from __future__ import annotations

import copy
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtally.llm.attention import AT_ONCE, BATCH, SIZE, STEP, WINDOW, Adam, CausalAttention, windows
from jobtally.llm.subwords import encoder
from jobtally.llm.tables import id_type, map_texts
from jobtally.session import remove_dir, run_dir

FOLDS, HELD_FOLD = 7, 2   # documents of this fold are not learned from
START_DOCS = 3_000        # documents, about, that give the model its start; then it learns from all
TURNS = 3                 # each learns from another part of the texts and ends with an average
RATE = 0.004              # of learning in the first turn
TASK_SUBWORDS = 8_000_000 # that a task learns from in all turns, at least, once there are enough for all cores
OWN_CLASSES, SHARED_CLASSES = 64, 32
KINDS = OWN_CLASSES + 88  # of preceding subwords, by which others share a class
FREQUENT = 1_000_000      # words above this fraction of the corpus are looked up in memory: fewer than FREQUENT
TEXTS_AT_ONCE, SUBWORDS_AT_ONCE = 1_000, 2_000_000  # that a task holds in memory as windows or words


def _ids(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint16)


def _words(texts: list[bytes | None]) -> pa.Array:
    """The words of each text, with A to Z in lower case; null where it has none."""
    lower = pc.ascii_lower(pa.array([text or b"" for text in texts], pa.large_binary()).view(pa.large_string()))
    bare = pc.ascii_trim_whitespace(lower)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(bare, ""), None, bare)).cast(pa.list_(pa.large_binary()))


def score_documents(docs: DataFrame, tokenizers: str) -> DataFrame:
    """Score every whole text, learning from those that are not held out.

    Returns, for each doc_id: ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``train_tokens``; ``base_score``, the log10 probability by word frequencies
    with one added to each count; and ``score``, the model's log10 probability of the text.

    A null text is empty: just its end. Rows that share a doc_id, or have none, are scored
    together as one document. Without any training text the model knows nothing, but all rows are
    scored. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "language-model")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS, F.lit(0))
    _read_corpus(docs.withColumn("held_out", fold == HELD_FOLD), tokenizers).write.option("compression", "zstd").parquet(f"{folder}/corpus")
    corpus = spark.read.parquet(f"{folder}/corpus")
    (corpus.where("word is not null").groupBy("word").agg(F.sum("n").alias("count"))
     .write.option("compression", "zstd").parquet(f"{folder}/counts"))
    texts = corpus.where("ids is not null").select("doc_id", "held_out", "ids")
    modelled = _model_scores(texts, encoder(tokenizers))
    based = _base_scores(docs, spark.read.parquet(f"{folder}/counts"), texts.where("not held_out").count())
    scored = (modelled.withColumnRenamed("doc_id", "_id").join(based, F.col("_id").eqNullSafe(F.col("doc_id")))
              .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score").checkpoint())
    remove_dir(spark, folder)
    return scored


def _read_corpus(docs: DataFrame, tokenizers: str) -> DataFrame:
    """One row with the subword ids of each text, and rows with word counts of the training texts."""
    def produce(texts, ids, held):
        bpe, packed, met = encoder(tokenizers), [], []
        learned = [None if out else text for text, out in zip(texts, held.to_pylist())]
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            part = slice(start, start + TEXTS_AT_ONCE)
            met.append(pa.RecordBatch.from_struct_array(_words(learned[part]).flatten().value_counts()))
            encoded = bpe.encode_texts([(t or b"").decode("utf-8", "replace") for t in texts[part]])
            packed += [zstandard.compress(subwords.astype(np.uint16).tobytes(), 1) for subwords in encoded]
        counted = pa.Table.from_batches(met).group_by("values").aggregate([("counts", "sum")])
        words, n = (counted.column(c).combine_chunks() for c in ("values", "counts_sum"))
        none = [None] * len(words)
        return {"doc_id": pa.concat_arrays([ids, pa.nulls(len(words), ids.type)]), "held_out": held.to_pylist() + none,
                "ids": packed + none, "word": pa.concat_arrays([pa.nulls(len(texts), pa.binary()), words.cast(pa.binary())]),
                "n": pa.concat_arrays([pa.nulls(len(texts), pa.int64()), n])}

    return map_texts(docs, produce, f"doc_id {id_type(docs)}, held_out boolean, ids binary, word binary, n long", ("doc_id", "held_out"))


def _base_scores(docs: DataFrame, counts: DataFrame, train_docs: int) -> DataFrame:
    """Word-frequency score of each document.

    Frequent words are looked up in memory; there can't be more than FREQUENT of them. The others
    are joined with their counts.
    """
    total, distinct = counts.agg(F.sum("count"), F.count("*")).first()
    total = (total or 0) + train_docs  # every training text has one end
    distinct += train_docs > 0
    frequent = {bytes(r[0]): math.log10(r[1] + 1) for r in counts.where(F.col("count") > total / FREQUENT).collect()}
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def produce(texts, ids):
        words = _words(texts)
        lengths = np.diff(words.offsets.to_numpy())
        owner, met = np.repeat(np.arange(len(texts)), lengths), words.flatten().dictionary_encode()
        values = np.array([known.value.get(word, np.nan) for word in met.dictionary.to_pylist()], float)
        place = met.indices.to_numpy()
        value = values[place]
        rare = np.isnan(value)
        seen = np.bincount(owner[~rare], minlength=len(texts)) + int(train_docs > 0)
        sums = np.bincount(owner[~rare], value[~rare], len(texts)) + math.log10(train_docs + 1)
        pairs, n = np.unique(owner[rare] * len(values) + place[rare], return_counts=True)
        of, word = np.divmod(pairs, max(1, len(values)))
        # The sums travel in a row of their own; no word has a space, so it meets no count.
        own = pa.array([b" %d" % (hash(text) % 1_000_003) for text in texts], pa.binary())
        none = len(pairs)
        return {"doc_id": ids.take(pa.array(np.concatenate([np.arange(len(texts)), of]))),
                "word": pa.concat_arrays([own, met.dictionary.take(pa.array(word)).cast(pa.binary())]),
                "n": pa.array(np.concatenate([lengths + 1, n])),
                "seen": pa.concat_arrays([pa.array(seen, pa.int64()), pa.nulls(none, pa.int64())]),
                "part": pa.concat_arrays([pa.array(sums, pa.float64()), pa.nulls(none, pa.float64())])}

    rows = map_texts(docs, produce, f"doc_id {id_type(docs)}, word binary, n long, seen long, part double", at_once=TEXTS_AT_ONCE)
    own = F.col("part").isNotNull()
    n_tokens = F.sum(F.when(own, F.col("n")))
    met = F.when(own, F.col("seen")).when(F.col("count").isNotNull(), F.col("n")).otherwise(0)
    value = F.when(own, F.col("part")).otherwise(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 1.0))
    return (rows.join(counts, "word", "left").groupBy("doc_id")
            .agg(n_tokens.alias("n_tokens"), F.sum(met).alias("n_known"),
                 (F.sum(value) - n_tokens * float(np.log10(total + distinct + 1))).alias("base_score"))
            .withColumn("train_tokens", F.lit(total).cast("long")))


def _model_scores(texts: DataFrame, bpe) -> DataFrame:
    """Train on texts that are not held out and score all of ``texts(doc_id, held_out, ids)``."""
    size, end = bpe.size, bpe.end
    training = texts.where("not held_out")

    def tally(batches):
        encoder.cache_clear()  # texts are encoded by now, and what the worker remembers of them takes much memory
        for batch in batches:
            found = np.zeros(size, np.int64)
            for data in batch.column(0).to_pylist():
                found += np.bincount(np.append(_ids(data), end), minlength=size)
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"id": pa.array(seen, pa.int64()), "n": pa.array(found[seen], pa.int64())})

    counts = np.zeros(size, np.int64)  # one number per subword, whatever the corpus
    for k, n in training.select("ids").mapInArrow(tally, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[k] = n
    part = int(2 ** 31 * min(1.0, START_DOCS / max(1, int(counts[end]))))
    sample = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 31)) < part).select("ids").collect()
    sample = [np.append(_ids(data), end).astype(np.int64) for data in sorted(bytes(r.ids) for r in sample)]
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, int(counts.sum()) // TASK_SUBWORDS)
    classes = subword_classes(counts, _preceding(training.coalesce(tasks), counts, end))
    model = CausalAttention(size, OWN_CLASSES + SHARED_CLASSES)
    if sample:
        inputs, targets, weights = (np.concatenate(x) for x in zip(*(windows(ids, end) for ids in sample)))
        model.train(inputs, classes[targets], weights)
    for turn in range(TURNS if counts[end] else 0):
        share = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(TURNS)) == turn).coalesce(tasks)
        _learn(model, share, classes, end, RATE * (1 - turn / TURNS))
    members = np.bincount(classes, minlength=OWN_CLASSES + SHARED_CLASSES)
    totals = np.bincount(classes, counts, minlength=len(members))
    within = np.log((counts + 1) / (totals + members)[classes])
    held = texts.sparkSession.sparkContext.broadcast((model, classes, within))

    def score(batches):
        model, classes, within = held.value
        for batch in batches:
            scores = _text_scores(batch, end, model, classes, within)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores)], names=["doc_id", "held_out", "score"])

    return (texts.mapInArrow(score, f"doc_id {id_type(texts)}, held_out boolean, score double")
            .groupBy("doc_id").agg(F.max("held_out").alias("held_out"), F.sum("score").alias("score")))


def _text_scores(batch: pa.RecordBatch, end: int, model: CausalAttention, classes: np.ndarray, within: np.ndarray) -> np.ndarray:
    """The log10 probability of each text; ``within`` holds that of a subword in its class, as a natural logarithm."""
    scores = [np.empty(0)]
    for ended in _pieces([batch], end):
        inputs, targets, weights = (np.concatenate(x) for x in zip(*(windows(ids, end) for ids in ended)))
        sums, opening = np.empty(len(inputs)), weights[:, 0]  # only a text's first window scores its first place
        for rows, first in (np.flatnonzero(opening), 0), (np.flatnonzero(~opening), WINDOW - STEP):
            for k in range(0, len(rows), AT_ONCE):
                part = rows[k:k + AT_ONCE]
                chance = model.log_probability(inputs[part], classes[targets[part]], first) + within[targets[part, first:]]
                sums[part] = np.where(weights[part, first:], chance, 0).sum(1)
        owner = np.cumsum(opening) - 1
        scores.append(np.bincount(owner, sums) / np.log(10))
    return np.concatenate(scores)


def _pieces(batches, end: int):
    """The ids of each text with its end, a few texts at a time: their windows take many times the memory."""
    for batch in batches:
        held, size = [], 0
        for data in batch.column("ids"):
            held.append(np.append(_ids(data.as_py()), end).astype(np.int64))
            size += len(held[-1])
            if len(held) == TEXTS_AT_ONCE or size >= SUBWORDS_AT_ONCE:
                yield held
                held, size = [], 0
        if held:
            yield held


def _learn(model: CausalAttention, texts: DataFrame, classes: np.ndarray, end: int, rate: float) -> None:
    """Train a copy of the model in each task, once over every window of ``texts``, and average them."""
    held = texts.sparkSession.sparkContext.broadcast((model, classes))
    sums = [f"s{k}" for k in range(SIZE)]

    def learn(batches):
        encoder.cache_clear()
        start, classes = held.value
        own = copy.deepcopy(start)
        adam, rng, before = Adam(own), np.random.default_rng(0), start.rows()
        met = np.zeros(len(before))
        for ended in _pieces(batches, end):
            inputs, targets, weights = (np.concatenate(x) for x in zip(*(windows(ids, end, WINDOW) for ids in ended)))
            order = rng.permutation(len(inputs))
            for k in range(0, len(order), BATCH):
                pick = order[k:k + BATCH]
                adam.step(inputs[pick], classes[targets[pick]], weights[pick], rate)
            met[:len(own.embed)] += np.bincount(inputs.ravel(), minlength=len(own.embed))
            met[len(own.embed):] += len(inputs)
        place = np.flatnonzero(met)
        moved = (own.rows() - before)[place] * met[place, None]
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(met[place]), *(pa.array(c, pa.float64()) for c in moved.T)],
                                         names=["place", "met", *sums])

    found = (texts.select("ids").mapInArrow(learn, "place int, met double, " + ", ".join(f"{c} double" for c in sums))
             .groupBy("place").agg(*(F.sum(c).alias(c) for c in ["met", *sums])).toArrow())  # a row for each of the model's
    rows = model.rows()
    moved = np.stack([found.column(c).to_numpy() for c in sums], 1) / found.column("met").to_numpy()[:, None]
    rows[found.column("place").to_numpy()] += moved.astype(np.float32)
    model.set_rows(rows)
    held.destroy()


def _frequent(counts: np.ndarray) -> np.ndarray:
    """The subwords that have a class of their own."""
    return np.argsort(-counts, kind="stable")[:OWN_CLASSES]


def _preceding(texts: DataFrame, counts: np.ndarray, end: int) -> np.ndarray:
    """How often a subword of each kind stands before each subword in all of ``texts``."""
    kinds = OWN_CLASSES + np.arange(len(counts)) % (KINDS - OWN_CLASSES)
    kinds[_frequent(counts)] = np.arange(OWN_CLASSES)

    def tally(batches):
        encoder.cache_clear()
        found = np.zeros(len(kinds) * KINDS, np.int64)
        for ended in _pieces(batches, end):
            ids = np.concatenate([[end], *ended])
            met, n = np.unique(ids[1:] * KINDS + kinds[ids[:-1]], return_counts=True)
            found[met] += n
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(found[seen])], names=["pair", "n"])

    pairs = texts.select("ids").mapInArrow(tally, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    before = np.zeros(len(kinds) * KINDS, np.float32)
    before[pairs.column("pair").to_numpy()] = pairs.column("n").to_numpy()
    return before.reshape(-1, KINDS)


def subword_classes(counts: np.ndarray, before: np.ndarray, rounds: int = 8) -> np.ndarray:
    """A class for each subword: the most frequent have their own, others share by what precedes them."""
    own = _frequent(counts)
    near = np.full(len(counts), OWN_CLASSES, np.int64)
    near[own] = np.arange(OWN_CLASSES)
    seen = np.flatnonzero((before.sum(1) >= 5) & (near == OWN_CLASSES))
    groups = np.arange(len(counts)) % SHARED_CLASSES
    if len(seen) >= SHARED_CLASSES:
        rows = np.sqrt(before[seen] / before[seen].sum(1, keepdims=True))
        centres = rows[np.argsort(-counts[seen], kind="stable")[:SHARED_CLASSES]]
        for _ in range(rounds):
            nearest = np.argmax(rows @ centres.T, 1)
            centres = np.stack([rows[nearest == k].sum(0) if (nearest == k).any() else centres[k] for k in range(SHARED_CLASSES)])
            centres /= np.linalg.norm(centres, axis=1, keepdims=True)
        groups[:] = SHARED_CLASSES - 1
        groups[seen] = nearest
    return np.where(near < OWN_CLASSES, near, OWN_CLASSES + groups)
