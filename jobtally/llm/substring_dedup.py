"""Removal of passages that an earlier document already holds, byte for byte.

Every string of LENGTH bytes belongs to the shard named by the smallest hash among its short
substrings. Equal strings therefore meet in one shard, and neighbouring strings of a text mostly go
there together as one stretch, so a text is sent a few times over instead of once for each byte.
Stretches that repeat as a whole are settled as such. Of the others, those that may share a string by
what stands beside their smallest short substring have their suffixes sorted in their shard.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtally.llm.suffix_sort import shared_prefixes, words_at
from jobtally.llm.tables import map_texts

LENGTH = 50
SHORT = 10                 # bytes of the hashed substrings
TEXT_AT_ONCE = 5_000_000   # bytes of text that a task cuts up together
SHARD_TEXT = 4_000_000     # bytes of text behind each shard
MARK_BITS = 20             # of a stretch's hash that tell it apart within its shard; the others name the shard
SIDE = (LENGTH - SHORT) // 2
COMPARED_AT_ONCE = 20_000  # stretches whose surroundings a task hashes together
SPAN_BITS = 20             # a removed span is start * 2^20 + size


def stretches(text: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts, joined and ending at ``ends``, into stretches: start, end and shard hash of each."""
    if len(text) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    least = short_hashes(words_at(text))
    width, wanted = 1, LENGTH - SHORT + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    # least[p] is now the smallest hash within the string that starts at p.
    doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(least)]
    inside = np.arange(len(least)) + LENGTH <= ends[np.minimum(doc, len(ends) - 1)]
    first = np.ones(len(least), bool)
    first[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
    starts = np.flatnonzero(first & inside)
    last = np.ones(len(least), bool)
    last[:-1] = first[1:] | ~inside[1:]
    return starts, np.flatnonzero(last & inside) + LENGTH, least[starts]


def short_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of the SHORT bytes from each place on, from the words at each place."""
    step = SHORT - 8
    hashes = _mixed(words[:-step], words[step:])
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0x165667B19E3779F9)
    return hashes


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a * np.uint64(0x9E3779B97F4A7C15) ^ b * np.uint64(0xC2B2AE3D27D4EB4F)


def surroundings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of stretches, and hashes of the SIDE bytes before or after their smallest short substring.

    A string has at least SIDE bytes on one side of it, so stretches that share a string share a hash.
    Where the substring stands several times, each place gives its hashes.
    """
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    begins, words = ends - sizes, words_at(b"".join(texts))
    hashes = short_hashes(words)
    across = (ends[:-1, None] - np.arange(1, SHORT)).ravel()  # these short substrings run into the next stretch
    hashes[across] = np.iinfo(np.uint64).max
    least = np.minimum.reduceat(hashes, begins)
    places = np.flatnonzero(hashes == np.repeat(least, sizes)[:len(hashes)])
    owner = np.searchsorted(ends, places, "right")
    found = []
    for room, first in ((places - begins[owner], -SIDE), (ends[owner] - places - SHORT, SHORT)):
        near = room >= SIDE
        at, own = places[near] + first, owner[near]
        beside = _mixed(_mixed(words[at], words[at + 8]), words[at + SIDE - 8])
        beside ^= beside >> np.uint64(31)
        found.append((own, _mixed(beside, least[own] + np.uint64(first % LENGTH))))
    return tuple(np.concatenate(x) for x in zip(*found))


def may_share(texts: list[bytes]) -> np.ndarray:
    """Whether each stretch may share a string with another; ``False`` is certain."""
    owners, hashes = [], []
    for k in range(0, len(texts), COMPARED_AT_ONCE):
        own, beside = surroundings(texts[k:k + COMPARED_AT_ONCE])
        owners.append(own + k)
        hashes.append(beside)
    owner, beside = np.concatenate(owners), np.concatenate(hashes)
    order = np.argsort(beside)
    same = np.flatnonzero(beside[order[1:]] == beside[order[:-1]])
    found = np.zeros(len(texts), bool)
    found[owner[order[same]]] = found[owner[order[same + 1]]] = True
    return found


def _pack(spans: list[tuple[int, int, int]], rows: list[tuple[int, int, bytes, int]]) -> bytes:
    """Settled spans ``doc, start, end`` and open stretches as one compressed value.

    A stretch is ``doc, start, bytes, mark``; equal strings lie in stretches of equal mark, of which
    the lowest MARK_BITS are kept. Numbers
    are stored by column and byte, the highest bytes of all first, which compresses far better.
    """
    docs, starts, texts, marks = zip(*rows) if rows else ((),) * 4
    marks = np.array(marks, np.int64) & (1 << MARK_BITS) - 1
    numbers = np.concatenate([np.array(spans, ">i8").reshape(-1, 3).T.ravel(),
                              *(np.array(x, ">i8") for x in (docs, starts, marks, [len(t) for t in texts]))]).astype(">i8")
    planes = numbers.view(np.uint8).reshape(-1, 8).T.tobytes()
    return zstandard.compress(b"".join([np.array([len(spans), len(rows)], np.int64).tobytes(), planes, *texts]), 3)


def _unpack(packed: list[bytes]) -> tuple[list[np.ndarray], list[tuple[int, int, bytes, int]]]:
    """The settled spans of a shard, and its stretches whose mark another one has too."""
    opened, spans = [], []
    for data in map(zstandard.decompress, packed):
        n, m = np.frombuffer(data, np.int64, 2).tolist()
        size = 3 * n + 4 * m
        planes = np.frombuffer(data, np.uint8, 8 * size, 16).reshape(8, size)
        numbers = np.ascontiguousarray(planes.T).view(">i8").ravel().astype(np.int64)
        spans.append(numbers[:3 * n].reshape(3, n).T)
        opened.append((data, numbers[3 * n:].reshape(4, m), 16 + 8 * size))
    times, rows = np.bincount(np.concatenate([numbers[2] for _, numbers, _ in opened])), []
    for data, (docs, starts, marks, sizes), begin in opened:
        ends = begin + np.cumsum(sizes)
        wanted = times[marks] > 1
        rows += [(doc, start, data[a:b], mark) for doc, start, a, b, mark in zip(
            *(x[wanted].tolist() for x in (docs, starts, ends - sizes, ends, marks)))]
    return spans, rows


def settle(rows: list[tuple[int, int, bytes, int]]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, bytes, int]]]:
    """Split stretches into those that a smaller doc_id has too, as spans, and the rest."""
    first: dict[bytes, int] = {}
    spans, left = [], []
    for row in sorted(rows, key=lambda r: r[0]):
        doc, start, text, _ = row
        if first.setdefault(text, doc) < doc:
            if spans and spans[-1][0] == doc and spans[-1][1] <= start <= spans[-1][2]:
                spans[-1] = (doc, spans[-1][1], max(spans[-1][2], start + len(text)))
            else:
                spans.append((doc, start, start + len(text)))
        else:
            left.append(row)
    return spans, left


def sorted_spans(rows: list[tuple[int, int, bytes, int]]) -> np.ndarray:
    """Spans ``doc, start, end`` of strings in these stretches that also occur at a smaller doc_id."""
    shared = Counter([r[3] for r in rows])
    rows = [r for r in rows if shared[r[3]] > 1]
    if rows:
        rows = [r for r, alike in zip(rows, may_share([r[2] for r in rows]).tolist()) if alike]
    if not rows:
        return np.zeros((0, 3), np.int64)
    docs, places = (np.array(x, np.int64) for x in zip(*[r[:2] for r in rows]))
    sizes = np.array([len(r[2]) for r in rows])
    offsets, strings = np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes - LENGTH + 1
    row = np.repeat(np.arange(len(rows)), strings)
    within = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    same = shared_prefixes(b"".join([r[2] for r in rows]), offsets[row] + within, LENGTH)
    if not same:
        return np.zeros((0, 3), np.int64)
    shares = np.array([len(x) for x in same])
    members = np.fromiter(chain.from_iterable(same), np.int64, shares.sum())
    begins = np.cumsum(shares) - shares
    owner = docs[row[members]]
    later = members[owner > np.repeat(np.minimum.reduceat(owner, begins), shares)]
    later.sort()
    starts = np.flatnonzero(np.diff(later, prepend=-2) != 1) if len(later) else later
    starts = np.union1d(starts, np.flatnonzero(np.diff(row[later], prepend=-1) != 0)) if len(later) else starts
    ends = np.append(starts[1:], len(later)) - 1 if len(later) else starts
    a, b = later[starts], later[ends]
    return np.column_stack([docs[row[a]], places[row[a]] + within[a], places[row[b]] + within[b] + LENGTH])


def _portions(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Deal out texts as ``number, offset, bytes``, about TEXT_AT_ONCE bytes at a time.

    A longer text comes in parts that overlap so far that each string lies in exactly one.
    """
    taken, size = [], 0
    for k, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - LENGTH + 1), TEXT_AT_ONCE):
            taken.append((k, offset, text[offset:offset + TEXT_AT_ONCE + LENGTH - 1]))
            size += len(taken[-1][2])
            if size >= TEXT_AT_ONCE:
                yield taken
                taken, size = [], 0
    if taken:
        yield taken


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans ``doc_id, span`` (bytes) covered by strings that a document with a smaller doc_id holds."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + total // SHARD_TEXT

    def cut(texts, ids):
        numbers, made = ids.to_pylist(), []
        for taken in _portions([text or b"" for text in texts]):
            joined = b"".join([part for _, _, part in taken])
            ends = np.cumsum([len(part) for _, _, part in taken])
            starts, stops, hashes = stretches(joined, ends)
            doc = np.searchsorted(ends, starts, "right")
            shift = np.array([offset for _, offset, _ in taken]) - np.concatenate([[0], ends[:-1]])
            begins = (starts + shift[doc]).tolist()
            marks = (hashes >> np.uint64(1)).tolist()
            rows = [(numbers[taken[d][0]], s, joined[a:b], mark) for d, s, a, b, mark in
                    zip(doc.tolist(), begins, starts.tolist(), stops.tolist(), marks)]
            spans, left = settle(rows)
            by_shard: dict[int, tuple[list, list]] = {}
            for span in spans:
                by_shard.setdefault(span[0] % shards, ([], []))[0].append(span)
            for row in left:
                by_shard.setdefault((row[3] >> MARK_BITS) % shards, ([], []))[1].append(row)
            made += [(shard, _pack(*parts)) for shard, parts in by_shard.items()]
        return {"shard": [m[0] for m in made], "packed": [m[1] for m in made]}

    def sort(key, group):
        settled, rows = _unpack(group.column("packed").to_pylist())
        spans, left = settle(rows)
        found = np.concatenate([*settled, np.array(spans, np.int64).reshape(-1, 3), sorted_spans(left)])
        size, most = found[:, 2] - found[:, 1], (1 << SPAN_BITS) - 1
        parts = -(-size // most)  # a longer span is given in several parts
        again = np.repeat(np.arange(len(found)), parts)
        start = found[again, 1] + most * (np.arange(len(again)) - np.repeat(np.cumsum(parts) - parts, parts))
        span = (start << SPAN_BITS) + np.minimum(found[again, 2] - start, most)
        return pa.table({"doc_id": pa.array(found[again, 0]), "span": pa.array(span)})

    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (map_texts(known, cut, "shard long, packed binary")
            .groupBy("shard").applyInArrow(sort, "doc_id long, span long"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a LENGTH-byte string that a document with a smaller doc_id holds.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes) and ``kept``, the
    remaining bytes joined; they may end within a character. Strings are compared as they stand in
    the input, so it doesn't matter what is removed elsewhere.

    ``doc_id`` must be a whole number. A null text is empty; rows that repeat a doc_id count as one
    document and each lose the passages found for it; a document without a doc_id stays whole.
    """
    def pack(texts, ids):
        return {"doc_id": ids, "packed": [zstandard.compress(text or b"", 3) for text in texts]}

    def remove(batches):
        for batch in batches:
            texts = [zstandard.decompress(data) for data in batch.column("packed").to_pylist()]
            made = [_without(text, spans) for text, spans in zip(texts, batch.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(text) for text in texts], pa.int64()), pa.array([m[0] for m in made], pa.int64()),
                pa.array([m[1] for m in made], pa.int64()), pa.array([m[2] for m in made], pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    packed = map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), pack, "doc_id long, packed binary")
    return (packed.join(spans, "doc_id", "left").select("doc_id", "packed", "spans")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def _without(text: bytes, spans: list[int] | None) -> tuple[int, int, bytes]:
    kept, end, runs, removed = [], 0, 0, 0
    for span in sorted(spans or []):
        start, stop = span >> SPAN_BITS, min(len(text), (span >> SPAN_BITS) + (span & (1 << SPAN_BITS) - 1))
        if start > end or not runs:
            kept.append(text[end:start])
            runs += 1
        if stop > end:
            removed += stop - max(start, end)
            end = stop
    return removed, runs, b"".join(kept) + text[end:]
