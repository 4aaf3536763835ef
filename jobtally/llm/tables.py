"""Shared plumbing of the corpus operators: reading tables, text batches, size-checked joins.

Every operator takes a DataFrame with at least ``doc_id`` and ``text`` and selects the columns it
needs, so extra columns never clash with its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side of a join is broadcast only after it has been counted and holds at most this many rows.
BROADCAST_ROWS = 50_000
# Otherwise each key of the large side is dealt to this many tasks.
SALTS = 32


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def map_texts(docs: DataFrame, produce: Callable[..., dict[str, list]], schema: str,
              columns: tuple[str, ...] = ("doc_id",), at_once: int | None = None) -> DataFrame:
    """Run ``produce(texts, *columns)`` on Arrow batches of whole texts.

    ``texts`` are UTF-8 bytes, ``None`` for a null text; the other columns are Arrow arrays.
    The function returns the output columns by name, each a list or an array. Where it needs much
    more memory than the texts, ``at_once`` is the most texts it gets in one call.
    """
    target = _arrow_schema(docs, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, at_once or whole.num_rows or 1):
                batch = whole.slice(start, at_once)
                texts = batch.column(len(columns)).cast(pa.binary()).to_pylist()
                made = produce(texts, *(batch.column(k) for k in range(len(columns))))
                yield pa.RecordBatch.from_arrays(
                    [_column(made[field.name], field.type) for field in target], schema=target)

    return docs.select(*columns, F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def _column(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, type=kind)


def _arrow_schema(docs: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_schema(_parse_datatype_string(schema))


def join_small(rows: DataFrame, small: DataFrame, keys: list[str], how: str = "left",
               entries: int | None = None) -> DataFrame:
    """Join a large table with one that is usually small, whatever keys hold most of the rows.

    ``small`` is counted, so it must be cheap to read twice (a checkpoint or a table); where its
    rows hold lists, ``entries`` gives their total length instead. Up to BROADCAST_ROWS it is
    broadcast, beyond that each key is dealt to SALTS tasks.
    """
    if (small.count() if entries is None else entries) <= BROADCAST_ROWS:
        return rows.join(F.broadcast(small), keys, how)
    dealt = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
    return salted.join(dealt, [*keys, "_salt"], how).drop("_salt")
