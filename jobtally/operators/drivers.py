"""What makes a click an application: one regression over publishers, hours and title words."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtally.functions.events import CLICK, QUALIFIED, UNQUALIFIED, loadable
from jobtally.operators.related import title_words

MOST_FACTORS = 2**31 - 1  # no factor is left out
SCHEMA = "kind string, value string, clicks bigint, applications bigint, effect double"


def _centred(weights: dict[str, float], base: float) -> tuple[float, dict[str, float]]:
    """The base's weight and all effects. A row has one publisher and one hour, so their means belong to the base."""
    for kind in ("publisher ", "hour "):
        names = [name for name in weights if name.startswith(kind)]
        mean = math.fsum(weights[name] for name in names) / len(names)
        weights |= {name: weights[name] - mean for name in names}
        base += mean
    return base, {name: math.exp(weight) for name, weight in weights.items()}


def application_drivers(log_df: DataFrame, jobs: DataFrame) -> DataFrame:
    """The effect of each factor on the odds that a row is an application rather than a click.

    A logistic regression with one weight per publisher (NULL as 0), hour of day and word of the job's title,
    each held to 1 by a unit normal prior on its logarithm; the base is free. Rows that agree in all factors
    are added up first. The weights, one number per factor, are held by Spark's driver, the rows are not.
    """
    words = jobs.select("job_id", title_words("title").alias("words"))
    rows = loadable(log_df).where(F.col("custom_track").isin(CLICK, QUALIFIED, UNQUALIFIED)).fillna(0, "publisher_id")
    is_click = F.col("custom_track") == CLICK
    cells = (rows.groupBy("publisher_id", F.hour("event_time").alias("hour"), "job_id")
                 .agg(F.count_if(is_click).alias("clicks"), F.count_if(~is_click).alias("applications"))
                 .join(words, "job_id", "left"))
    named = F.concat(F.array(F.concat(F.lit("publisher "), F.col("publisher_id")), F.concat(F.lit("hour "), F.col("hour"))),
                     F.coalesce(F.transform("words", lambda word: F.concat(F.lit("word "), word)), F.array()))
    cells = cells.select("clicks", "applications", named.alias("factors")).persist()
    try:
        clicks, applications = cells.agg(F.sum("clicks"), F.sum("applications")).first()
        if clicks is None:
            return log_df.sparkSession.createDataFrame([], SCHEMA)
        counter = CountVectorizer(inputCol="factors", outputCol="features", binary=True, minDF=1, vocabSize=MOST_FACTORS)
        vocabulary = counter.fit(cells)
        outcomes = (vocabulary.transform(cells)
                    .select("features", F.explode(F.create_map(F.lit(0.0), "clicks", F.lit(1.0), "applications")).alias("label", "weight"))
                    .where(F.col("weight") > 0))
        model = LogisticRegression(weightCol="weight", regParam=1 / (clicks + applications), standardization=False,
                                   maxIter=1000, tol=1e-14).fit(outcomes)
        base_weight, effects = _centred(dict(zip(vocabulary.vocabulary, model.coefficients.toArray().tolist())), model.intercept)
        effects = log_df.sparkSession.createDataFrame(list(effects.items()), "factor string, effect double")
        counts = (cells.select(F.explode("factors").alias("factor"), "clicks", "applications")
                       .groupBy("factor").agg(F.sum("clicks").alias("clicks"), F.sum("applications").alias("applications")))
        base = log_df.sparkSession.createDataFrame([("base", "", clicks, applications, math.exp(base_weight))], SCHEMA)
        kind = F.substring_index("factor", " ", 1)
        return (counts.join(effects, "factor")
                      .select(kind.alias("kind"), F.expr("substring(factor, instr(factor, ' ') + 1)").alias("value"),
                              "clicks", "applications", "effect").unionByName(base))
    finally:
        cells.unpersist()
