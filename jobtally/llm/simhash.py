"""Near-duplicate documents by SimHash: 64-bit fingerprints, compared exactly tile by tile.

Fingerprints are first made distinct, so copies of a text cost nothing. Each is described by the
bit counts of its four 16-bit quarters. These counts change by no more than the number of
differing bits, so tiles of fingerprints sorted by them are compared (exclusive-or and bit count in
numpy) only where their counts come within the radius; all other pairs are proven apart.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtally.llm.components import connected_components, roots, union
from jobtally.llm.tables import id_type, map_texts

TILE = 16_384       # fingerprints in a tile: 128 KB
BLOCK = 512         # fingerprints on each side of one numpy comparison
HASHED_AT_ONCE = 65_536
CELLS = 17 ** 4     # possible bit counts of four quarters


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles (ASCII case ignored), as a signed 64-bit number.

    A bit is set where over half of the shingles' hashes have it. A text with fewer words than a
    shingle is one shingle; one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    total, counts = len(words) - shingle_words + 1, np.zeros(64, np.int64)
    for start in range(0, total, HASHED_AT_ONCE):
        part = words[start:start + HASHED_AT_ONCE + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def produce(texts, ids):
        return {"doc_id": ids, "simhash": [fingerprint(text, shingle_words) for text in texts]}

    return map_texts(docs, produce, f"doc_id {id_type(docs)}, simhash long")


def quarter_counts(values: np.ndarray) -> np.ndarray:
    """Bit counts of the four 16-bit quarters of each fingerprint, one row each."""
    return np.bitwise_count(np.ascontiguousarray(values).view(np.uint16)).reshape(-1, 4).astype(np.int16)


def cell_of(values: np.ndarray) -> np.ndarray:
    return quarter_counts(values).astype(np.int64) @ np.array([17 ** 3, 17 ** 2, 17, 1])


def linked(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles (or within one) at most ``radius`` bits apart.

    The links form a forest: fewer links than fingerprints, however large a group of copies is.
    """
    values = left if right is None else np.concatenate([left, right])
    unsigned = values.view(np.uint64)  # numpy counts the bits of a signed number's absolute value
    first_right = 0 if right is None else len(left)
    order = [np.argsort(cell_of(part), kind="stable") for part in ([left] if right is None else [left, right])]
    sides = []
    for k, places in enumerate(order):
        places = places + k * first_right
        blocks = [places[i:i + BLOCK] for i in range(0, len(places), BLOCK)]
        counts = [quarter_counts(values[b]) for b in blocks]
        sides.append((blocks, np.array([c.min(0) for c in counts]), np.array([c.max(0) for c in counts])))
    (rows, low, high), (columns, other_low, other_high) = sides[0], sides[-1]
    parent = np.arange(len(values))
    for i, a in enumerate(rows):
        gap = np.maximum(0, np.maximum(other_low - high[i], low[i] - other_high)).sum(1)
        for j in np.flatnonzero(gap <= radius):
            if right is None and j < i:
                continue
            b = columns[j]
            near = np.bitwise_count(unsigned[a][:, None] ^ unsigned[b][None, :]) <= radius
            x, y = np.nonzero(near)
            if len(x):
                union(parent, a[x], b[y])
    top = roots(parent, np.arange(len(values)))
    tied = np.flatnonzero(top != np.arange(len(values)))
    return values[tied], values[top[tied]]


class Tiling:
    """Deals fingerprints to tiles by their quarters' bit counts, at most about TILE in each.

    Built from the number of fingerprints in each cell of equal bit counts: at most 17^4 numbers,
    whatever the size of the corpus. A cell larger than a tile is dealt to several by hash.
    """

    def __init__(self, cells: np.ndarray, sizes: np.ndarray, tile: int = TILE):
        self.first = np.zeros(CELLS, np.int64)
        self.parts = np.ones(CELLS, np.int64)
        boxes, filled = [], tile + 1
        for k in np.argsort(cells):
            cell, size = int(cells[k]), int(sizes[k])
            corner = np.array([cell // 17 ** 3, cell // 17 ** 2 % 17, cell // 17 % 17, cell % 17])
            if size > tile:
                self.first[cell], self.parts[cell] = len(boxes), -(-size // tile)
                boxes += [[corner, corner]] * int(self.parts[cell])
                filled = tile + 1
                continue
            if filled + size > tile:
                boxes.append([corner, corner])
                filled = 0
            boxes[-1] = [np.minimum(boxes[-1][0], corner), np.maximum(boxes[-1][1], corner)]
            self.first[cell] = len(boxes) - 1
            filled += size
        self.low = np.array([b[0] for b in boxes]).reshape(-1, 4)
        self.high = np.array([b[1] for b in boxes]).reshape(-1, 4)

    def tile_of(self, values: np.ndarray) -> np.ndarray:
        cell = cell_of(values)
        mixed = (values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        return self.first[cell] + mixed.astype(np.int64) % self.parts[cell]

    def partners(self, tile: int, radius: int) -> np.ndarray:
        """Tiles whose bit counts come within ``radius`` of this tile's, itself included."""
        gap = np.maximum(0, np.maximum(self.low - self.high[tile], self.low[tile] - self.high)).sum(1)
        return np.flatnonzero(gap <= radius)


def simhash_links(distinct: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints of ``distinct(simhash)`` within ``radius`` bits."""
    quarters = [F.bit_count(F.shiftrightunsigned("simhash", 16 * k).bitwiseAND(F.lit(65535))) for k in range(4)]
    cell = sum((count * 17 ** (3 - k) for k, count in enumerate(quarters)), F.lit(0))
    sizes = distinct.groupBy(cell.cast("int").alias("cell")).count().collect()  # 17^4 rows at most
    tiling = Tiling(np.array([r[0] for r in sizes], np.int64), np.array([r[1] for r in sizes], np.int64), tile)

    def deal(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({"tile": pa.array(tiling.tile_of(values), pa.int64()), "simhash": batch.column(0)})

    def pack(key, group):
        number, values = key[0].as_py(), group.column("simhash").to_numpy()
        partners = tiling.partners(number, radius)
        return pa.table({
            "one": pa.array(np.minimum(partners, number), pa.int64()),
            "other": pa.array(np.maximum(partners, number), pa.int64()),
            "tile": pa.array([number] * len(partners), pa.int64()),
            "fingerprints": pa.array([values.tobytes()] * len(partners), pa.binary())})

    def compare(key, group):
        tiles = [np.frombuffer(x, np.int64) for x in group.column("fingerprints").to_pylist()]
        one, other = key[0].as_py(), key[1].as_py()
        if one != other and len(tiles) < 2:
            a = b = np.zeros(0, np.int64)
        else:
            a, b = linked(tiles[0], tiles[1] if one != other else None, radius)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (distinct.select("simhash").mapInArrow(deal, "tile long, simhash long")
            .groupBy("tile").applyInArrow(pack, "one long, other long, tile long, fingerprints binary")
            .groupBy("one", "other").applyInArrow(compare, "a long, b long"))


def simhash_components(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are chained by at most ``radius`` differing bits.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id
    reachable through such links (the document's own if there is none smaller).

    Null and empty texts have fingerprint zero and link like any other. Rows that repeat a doc_id
    each get their own row. A null doc_id gets its row too but never names a component unless all
    its members lack one. An empty table gives an empty result; other columns are ignored.
    """
    marked = fingerprints(docs, shingle_words).checkpoint()
    classes = marked.groupBy("simhash").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    groups = connected_components(simhash_links(classes, radius))
    named = classes.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "first_doc", F.coalesce("component", "simhash").alias("component"))
    least = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    members = named.join(least, "component").select("simhash", "component_id")
    return marked.join(members, "simhash").select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Keep the document with the smallest doc_id of each SimHash component, with all its columns.

    Documents without a doc_id are kept. Rows that repeat a kept doc_id are kept as they are.
    """
    later = simhash_components(docs, shingle_words, radius).where("component_id < doc_id").select("doc_id")
    return docs.join(later.distinct(), "doc_id", "left_anti")
