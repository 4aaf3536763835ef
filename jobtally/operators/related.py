"""Job adverts with similar titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtally.session import run_dir

WORD = r"[\p{L}\p{M}\p{Nd}]+"
# Similarities in per cent down to which neighbours are sought, one after the other, while a title has too few.
LEVELS = (75, 50, 25, 0)


def title_words(title: Column | str) -> Column:
    """The distinct words of a title in lower case: longest runs of letters, combining marks and digits."""
    return F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(f"({WORD})"), 1))


def _first_words(per_cent: int) -> Column:
    """How many of a title's rarest words hold one that any title so similar shares."""
    least_shared = F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(per_cent) / F.lit(100)))
    return F.slice("words", F.lit(1), (F.col("n") - least_shared + 1).cast("int"))


def related_jobs(jobs: DataFrame, most: int = 5) -> DataFrame:
    """For each job the ``most`` others whose titles share the largest part of their words.

    ``jobs`` has ``job_id``, ``title`` and ``created_at``. Ties go to the later advert, then to the smaller
    id. Jobs without words are left out.

    Jobs with the same words are compared once, and only their ``most + 1`` newest can be anyone's
    neighbours, so copies never meet in pairs. Two titles that are similar enough share one of their
    rarest words: close neighbours are found by these alone, and frequent words are looked up
    only for titles that have too few close ones.
    """
    spark = jobs.sparkSession
    folder = run_dir(spark, "related_jobs")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    named = (jobs.select("job_id", "created_at", F.sort_array(title_words("title")).alias("words"))
                 .where(F.size("words") > 0))
    in_turn = Window.partitionBy("words").orderBy(F.desc_nulls_last("created_at"), "job_id")
    newest = named.withColumn("turn", F.row_number().over(in_turn)).where(F.col("turn") <= most + 1)
    titles = newest.groupBy("words").agg(F.min_by("job_id", "turn").alias("title_id"),
                                         F.collect_list(F.struct("created_at", "job_id")).alias("members"))
    titles = written(titles, "titles")
    counts = titles.select(F.explode("words").alias("word")).groupBy("word").count()
    by_rarity = (titles.select("title_id", F.explode("words").alias("word")).join(counts, "word")
                       .groupBy("title_id").agg(F.sort_array(F.collect_list(F.struct("count", "word"))).alias("found"))
                       .select("title_id", F.col("found.word").alias("words"), F.size("found").alias("n")))
    by_rarity = written(by_rarity, "words")

    rank = Window.partitionBy("title_id").orderBy(F.desc("similarity"), F.desc_nulls_last("created_at"), "job_id")
    open_titles, done = by_rarity, []
    for level in LEVELS:
        asked = open_titles.select("title_id", "n", F.explode(_first_words(level)).alias("word"))
        offered = by_rarity.select(F.col("title_id").alias("other_id"), F.col("n").alias("other_n"),
                                   F.explode(_first_words(level)).alias("word"))
        close = (F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * level)
        pairs = asked.join(offered, "word").where(close).select("title_id", "other_id").distinct()
        shared = F.size(F.array_intersect("words", "other_words"))
        measured = (pairs.join(by_rarity, "title_id")
                         .join(by_rarity.select(F.col("title_id").alias("other_id"), F.col("words").alias("other_words")), "other_id")
                         .withColumn("shared", shared)
                         .withColumn("either", F.size("words") + F.size("other_words") - F.col("shared"))
                         .where(F.col("shared") * 100 >= F.col("either") * level)
                         .select("title_id", "other_id", (F.col("shared") / F.col("either")).alias("similarity")))
        members = titles.select(F.col("title_id").alias("other_id"), F.explode("members").alias("member"))
        ranked = (measured.join(members, "other_id").select("title_id", "similarity", "member.*")
                          .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= most + 1))
        ranked = written(ranked, f"level-{level}")
        full = ranked.where(F.col("rank") == most + 1).select("title_id")
        done.append(ranked.join(full, "title_id", "left_semi") if level else ranked)
        open_titles = open_titles.join(full, "title_id", "left_anti")

    near = done[0]
    for ranked in done[1:]:
        near = near.unionByName(ranked)
    near = near.groupBy("title_id").agg(F.sort_array(F.collect_list(
        F.struct("rank", F.col("job_id").alias("related_job_id"), "similarity"))).alias("near"))
    others = F.slice(F.filter("near", lambda job: job["related_job_id"] != F.col("job_id")), 1, most)
    return (named.join(titles.select("words", "title_id"), "words").join(near, "title_id")
                 .select("job_id", F.posexplode(others).alias("place", "other"))
                 .select("job_id", (F.col("place") + 1).alias("rank"), "other.related_job_id", "other.similarity"))
