"""Mixing the sources of a corpus to target weights by repeating documents.

Sizes are summed per source, each source's target is set against its size, and a document is emitted
as often as that rate says: its whole part always, its fraction by one draw seeded with the document's hash.
Only the table of sources, one row each, is ever moved; the documents stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtally.llm.tables import join_small

WORD = r"[^\x20\x09-\x0D]+"
DRAWS = 1 << 40


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id, source, text`` and ``size``, the number of words of the text (null: 0); other columns are ignored."""
    return docs.select("doc_id", "source", "text", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source, source_size`` of documents with a ``size``; a null source is one of its own."""
    return docs.groupBy("source").agg(F.sum("size").alias("source_size"))


def targets(sources: DataFrame, most: float) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``.

    The sizes of all sources are shared out by weight. A source gets at most ``most`` times its own
    size; what it can't take is shared out again among the others. So each source takes the lesser
    of its limit and ``level * weight``: ordered by the level at which a source is full, the
    first one that doesn't fill up gives the common level. Weights must be above 0.
    """
    by_level = Window.orderBy("_full", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    full = sources.withColumn("_limit", F.col("source_size") * F.lit(float(most))).withColumn("_full", F.col("_limit") / F.col("weight"))
    left = full.withColumn("_level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(by_level), F.lit(0.0)))
                           / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_level), F.lit(0))))
    level = F.min(F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "source", "_level"))).over(everything)["_level"]
    return (left.withColumn("target", F.least("_limit", F.coalesce(level * F.col("weight"), F.col("_limit"))))
            .select("source", "source_size", "weight", "target"))


def plan_copies(docs: DataFrame, shares: DataFrame, seed: int = 1) -> DataFrame:
    """Add to documents with a ``size``: their source's ``source_size`` and ``target``, and ``copies``.

    ``shares`` comes from :func:`targets` and must be cheap to read twice. The draw depends on the
    seed, doc_id and text alone, so reruns agree whatever the partitions; rows that repeat both are
    drawn alike. Documents of a source without a share get no copy.
    """
    def keyed(table):
        return table.withColumn("_named", F.col("source").isNotNull()).withColumn("_source", F.coalesce("source", F.lit("")))

    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(DRAWS)) / F.lit(float(DRAWS))
    shares = keyed(shares).select("_named", "_source", "source_size", "target")
    return (join_small(keyed(docs), shares, ["_named", "_source"]).drop("_named", "_source")
            .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int")))


def emit_copies(planned: DataFrame) -> DataFrame:
    """Every document as often as its ``copies`` say, numbered from 0 in ``copy``."""
    return planned.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
