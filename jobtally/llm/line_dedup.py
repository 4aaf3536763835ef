"""Reversible line deduplication over a growing set of documents.

A line's key is the line without white space around it and without ASCII case. Of the documents
that hold a key, only the one with the smallest doc_id keeps its lines. The index knows exactly
which documents hold which key, so a document can be taken out again and the lines it had
displaced return elsewhere. A cuckoo filter per shard tells new keys from known ones: keys that
it rules out are appended to the exact tables, and only the others are looked up there.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtally.llm.cuckoo import CuckooFilter
from jobtally.llm.tables import id_type, map_texts

SPACES = b" \t\n\r\x0b\x0c"
MIN_CHARS = 10             # shorter lines are never dropped
KEYS_PER_SHARD = 500_000   # sizes a shard's filter (about 1.3 MB) and the task that updates it


@dataclass(frozen=True)
class LineIndex:
    """The state of line deduplication; write the three tables to keep it between runs."""

    references: DataFrame  # key, doc_id: one row for each document that holds the key
    counts: DataFrame      # key, shard, n_docs, first_doc: the exact reference counts
    filters: DataFrame     # shard, filter: which keys a shard may hold
    shards: int


def line_key(line: bytes) -> bytes | None:
    """128-bit key of a line, or ``None`` for one too short to count."""
    line = line.strip(SPACES).lower()
    if len(line) < MIN_CHARS or len(line) < 4 * MIN_CHARS and len(line.decode("utf-8", "replace")) < MIN_CHARS:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def line_references(docs: DataFrame) -> DataFrame:
    def produce(texts, ids):
        keys = [{line_key(line) for line in (text or b"").split(b"\n")} - {None} for text in texts]
        rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        return {"key": [key for held in keys for key in held], "doc_id": ids.take(pa.array(rows))}

    return map_texts(docs.where("doc_id is not null"), produce, f"key binary, doc_id {id_type(docs)}").distinct()


def build_index(docs: DataFrame, keys_per_shard: int = KEYS_PER_SHARD) -> LineIndex:
    """Index a first set of documents; shards are sized for its number of keys."""
    references = line_references(docs).checkpoint()
    shards = int(1 + references.agg(F.approx_count_distinct("key")).first()[0] // keys_per_shard)
    none = docs.sparkSession.createDataFrame([], "shard int, filter binary")
    fresh, _, filters = _sift(none, _counted(references, shards))
    return LineIndex(references, fresh, filters, shards)


def insert(index: LineIndex, docs: DataFrame) -> LineIndex:
    """Add documents whose doc_ids the index doesn't hold yet.

    Keys that the filters rule out are new: they are appended without a lookup. Only the others are
    looked up in the exact counts, which tell known keys from those that a filter mistook.
    """
    references = line_references(docs).checkpoint()
    fresh, maybe, filters = _sift(index.filters, _counted(references, index.shards))
    mistaken = maybe.join(index.counts, "key", "left_anti").select(fresh.columns).checkpoint()
    more = maybe.select("key", F.col("n_docs").alias("more"), F.col("first_doc").alias("other"))
    known = index.counts.join(more, "key", "left").select(
        "key", "shard", (F.col("n_docs") + F.coalesce("more", F.lit(0))).alias("n_docs"),
        F.least("first_doc", "other").alias("first_doc"))
    return LineIndex(index.references.union(references), known.union(fresh).union(mistaken).checkpoint(),
                     _update(filters, mistaken, CuckooFilter.add).checkpoint(), index.shards)


def delete(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """Take documents out again; lines they had displaced belong to the next document that has them."""
    ids = doc_ids.select("doc_id").distinct()
    references = index.references.join(ids, "doc_id", "left_anti").select("key", "doc_id").checkpoint()
    touched = index.references.join(ids, "doc_id", "left_semi").select("key").distinct().checkpoint()
    left = _counted(references.join(touched, "key", "left_semi"), index.shards)
    counts = index.counts.join(touched, "key", "left_anti").union(left.select(index.counts.columns)).checkpoint()
    gone = index.counts.join(touched, "key", "left_semi").join(counts, "key", "left_anti")
    return LineIndex(references, counts, _update(index.filters, gone, CuckooFilter.remove).checkpoint(), index.shards)


def clean(index: LineIndex, docs: DataFrame) -> DataFrame:
    """Drop repeated lines from indexed documents.

    Returns all columns of ``docs`` with ``text`` replaced by the remaining lines, then
    ``n_lines`` (before) and ``n_dropped``; columns of these names in ``docs`` are replaced.
    A null or empty text is one empty line. Documents without a doc_id or outside the index stay
    whole, and a document that loses every line stays with an empty text.
    """
    shared = index.counts.where("n_docs > 1").select("key", "first_doc")
    dropped = (index.references.join(shared, "key").where("doc_id > first_doc")
               .groupBy("doc_id").agg(F.collect_set("key").alias("_keys")))
    kept = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped", "_keys")]
    joined = docs.select(*kept, F.col("text").cast("string").alias("text")).join(dropped, "doc_id", "left")
    schema = joined.select(*kept, "text", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema

    def rebuild(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            made = [_without(text, keys) for text, keys in zip(texts, batch.column("_keys").to_pylist())]
            columns = [batch.column(c) for c in kept] + [
                pa.array([m[0] for m in made], pa.binary()).cast(pa.string()),
                pa.array([m[1] for m in made], pa.int64()), pa.array([m[2] for m in made], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "text", "n_lines", "n_dropped"])

    return joined.mapInArrow(rebuild, schema).select(
        *[c for c in docs.columns if c in kept or c == "text"], "n_lines", "n_dropped")


def _without(text: bytes | None, keys: list[bytes] | None) -> tuple[bytes | None, int, int]:
    lines = (text or b"").split(b"\n")
    if not keys:
        return text, len(lines), 0
    drop = set(keys)
    left = [line for line in lines if line_key(line) not in drop]
    return b"\n".join(left), len(lines), len(lines) - len(left)


def _counted(references: DataFrame, shards: int) -> DataFrame:
    return (references.groupBy("key").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"))
            .select("key", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"), "n_docs", "first_doc"))


def _words(keys: pa.ChunkedArray) -> np.ndarray:
    """The first half of each 128-bit key, as the filters' 64-bit keys."""
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2]


def _sift(filters: DataFrame, counted: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Part keys into those that their shard's filter rules out and those that it may hold.

    Returns both, and the filters with the first ones added.
    """
    names = counted.columns

    def part(key, keys, held):
        words, found = _words(keys.column("key")), held.column("filter").to_pylist()
        marks = CuckooFilter.from_bytes(found[0]) if found else CuckooFilter(len(words))
        maybe = marks.maybe(words) if found else np.zeros(len(words), bool)
        marks.add(words[~maybe])
        rows = keys.append_column("maybe", pa.array(maybe)).append_column("filter", pa.nulls(len(keys), pa.binary()))
        last = pa.Table.from_pylist([{"shard": key[0].as_py(), "filter": marks.to_bytes()}], rows.schema)
        return pa.concat_tables([rows, last])

    schema = f"key binary, shard int, n_docs long, first_doc {counted.schema['first_doc'].dataType.simpleString()}, maybe boolean, filter binary"
    parted = counted.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(part, schema).checkpoint()
    return (parted.where("not maybe").select(names), parted.where("maybe").select(names),
            parted.where("filter is not null").select("shard", "filter"))


def _update(filters: DataFrame, keys: DataFrame, change) -> DataFrame:
    """Add keys to, or remove them from, the filters of their shards."""
    def apply(key, rows, held):
        words, found = _words(rows.column("key")), held.column("filter").to_pylist()
        marks = CuckooFilter.from_bytes(found[0]) if found else CuckooFilter(len(words))
        change(marks, words)
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "filter": pa.array([marks.to_bytes()], pa.binary())})

    return (keys.select("shard", "key").groupBy("shard").cogroup(filters.groupBy("shard"))
            .applyInArrow(apply, "shard int, filter binary"))
