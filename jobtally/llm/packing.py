"""Packing documents into training sequences of fixed length, with as few sequences as possible.

Only the lengths of documents decide how they pack, and lengths up to the capacity are few. So the
corpus is reduced to one count per length, the bin packing is solved on these counts (first
Martello and Toth's dominance rule, which fixes sets that no other choice can beat, then best fit
for what is left), and each document takes its place from the solution by its rank among the
documents of its length. The solution's size depends on the capacity, never on the corpus.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtally.llm.subwords import encoder
from jobtally.llm.tables import id_type, map_texts

CAPACITY = 1024
END = 2
RANKED_TOGETHER = 20_000  # most pieces of one length that one task numbers, on average


def cut(ids: np.ndarray, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be shorter than the capacity."""
    first = len(ids) % capacity or min(len(ids), capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, len(ids), capacity)]


def pieces(docs: DataFrame, tokenizers: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents, end each with the id END, and cut those longer than a sequence."""
    def produce(texts, ids):
        bpe, rows = encoder(tokenizers), []
        for k, text in enumerate(texts):
            tokens = np.append(bpe.encode((text or b"").decode("utf-8", "replace")), np.uint32(END)).astype("<u4")
            rows += [(k, piece, start, length, zlib.crc32(tokens[start:start + length]))
                     for piece, (start, length) in enumerate(cut(tokens, capacity))]
        table = list(zip(*rows))
        return {"doc_id": ids.take(pa.array(table[0])), "piece": table[1], "start": table[2],
                "length": table[3], "ids_crc32": table[4]}

    return map_texts(docs, produce, f"doc_id {id_type(docs)}, piece int, start long, length long, ids_crc32 long")


def dominant_set(counts: np.ndarray, length: int, capacity: int) -> tuple[int, ...] | None:
    """Companions that can be fixed beside an item of this length, or ``None`` if none is proven.

    ``counts`` holds the items besides this one. One companion dominates when anything else that
    fits beside the item is no larger in total, so that the two could trade places.
    """
    room = capacity - length
    fitting = np.flatnonzero(counts[:room + 1])
    if not len(fitting):
        return ()
    best = int(fitting[-1])
    if best == room:
        return (best,)
    smallest = np.repeat(fitting[:3], np.minimum(counts[fitting[:3]], 3))[:3]
    if len(smallest) < 2 or smallest[:2].sum() > room:
        return (best,)
    if len(smallest) < 3 or smallest.sum() > room:  # two companions at most
        mates = np.searchsorted(fitting, room - fitting, "right") - 1
        alone = (mates >= 0) & (fitting[mates] == fitting) & (counts[fitting] < 2)
        mates = np.where(alone, mates - 1, mates)
        pairs = (fitting + fitting[mates])[mates >= 0]
        if best >= pairs.max(initial=0):
            return (best,)
    return None


def solve(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """Pack ``counts[length]`` items of each length: ``(times, lengths in one sequence)``."""
    left, packed = counts.astype(np.int64).copy(), []

    def take(lengths: tuple[int, ...]) -> None:
        need = np.bincount(lengths, minlength=len(left))
        used = np.flatnonzero(need)
        times = int((left[used] // need[used]).min())
        left[used] -= times * need[used]
        packed.append((times, lengths))

    # Dominance: the instance shrinks as long as the largest item has a proven set.
    stuck = np.zeros(len(left), bool)
    while True:
        lengths = np.flatnonzero((left > 0) & ~stuck)
        if not len(lengths):
            break
        length = int(lengths[-1])
        left[length] -= 1
        chosen = dominant_set(left, length, capacity)
        left[length] += 1
        if chosen is None:
            stuck[length] = True
        else:
            take((length, *chosen))
    # Best fit of the rest, largest first: each item goes where the least room remains.
    rooms: dict[int, dict[tuple[int, ...], int]] = {}
    for length in np.flatnonzero(left)[::-1]:
        length, items = int(length), int(left[length])
        while items:
            room = min((r for r in rooms if r >= length), default=capacity)
            if room == capacity:
                per = capacity // length
                full, rest = divmod(items, per)
                for times, lengths in ((full, (length,) * per), (int(rest > 0), (length,) * rest)):
                    if times:
                        rooms.setdefault(capacity - length * len(lengths), {}).setdefault(lengths, 0)
                        rooms[capacity - length * len(lengths)][lengths] += times
                break
            lengths = next(iter(rooms[room]))
            times = min(items, rooms[room][lengths])
            rooms[room][lengths] -= times
            if not rooms[room][lengths]:
                del rooms[room][lengths]
            if not rooms[room]:
                del rooms[room]
            same = rooms.setdefault(room - length, {})
            same[(*lengths, length)] = same.get((*lengths, length), 0) + times
            items -= times
    return packed + [(times, lengths) for held in rooms.values() for lengths, times in held.items()]


class Places:
    """Where the n-th piece of each length goes: a lookup table made from a solution."""

    def __init__(self, packed: list[tuple[int, tuple[int, ...]]], capacity: int):
        runs: list[list[tuple[int, int, int]]] = [[] for _ in range(capacity + 1)]
        ranks, sequence = [0] * (capacity + 1), 0
        for times, lengths in packed:
            offset = 0
            for length in lengths:
                runs[length].append((ranks[length], sequence, offset))
                ranks[length] += times
                offset += length
            sequence += times
        self.sequences = sequence
        self.runs = [np.array(run, np.int64).reshape(-1, 3) for run in runs]

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces given by length and rank (from 0)."""
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths):
            rows, run = np.flatnonzero(lengths == length), self.runs[length]
            held = run[np.searchsorted(run[:, 0], ranks[rows], "right") - 1]
            sequence[rows], offset[rows] = held[:, 1] + ranks[rows] - held[:, 0], held[:, 2]
        return sequence, offset


def pack(docs: DataFrame, tokenizers: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    A null or empty text still has its end token and is packed. Rows that repeat a doc_id are
    packed each; a null doc_id is kept. An empty table gives no rows; other columns are ignored.
    """
    cut_up = pieces(docs, tokenizers, capacity).checkpoint()
    buckets = 1 + cut_up.count() // RANKED_TOGETHER
    dealt = cut_up.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").count().checkpoint()
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    ranked = dealt.join(first, ["length", "bucket"]).withColumn(
        "rank", F.col("first") - 1 + F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")))

    counts = np.zeros(capacity + 1, np.int64)  # one number per length, whatever the corpus
    for length, count in sizes.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = count
    places = Places(solve(counts, capacity), capacity)

    def locate(batches):
        for batch in batches:
            sequence, offset = places.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", F.col("rank").cast("long").alias("rank")).mapInArrow(
        locate, f"doc_id {id_type(docs)}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
