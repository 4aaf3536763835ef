"""Quality rules whose limits follow each language and source.

Measures of every text (repetition, symbols, capitals, word length) are gathered in mergeable
quantile sketches per language and source. A text is rejected where a measure lies far outside the
usual spread of its own group; a group with few texts is judged by the merged sketches of its
language, or of the whole corpus.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtally.llm.tables import id_type, join_small, map_texts

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_TEXTS = 200  # texts a group needs for limits of its own
SPREADS = 6.0      # how many times the distance from the lowest tenth to the median is usual above the median
# Measures, and how far above the usual values (and what a quarter of the group exceeds) each may lie.
SLACK = {"symbol_share": 0.05, "sign_share": 0.5, "capital_share": 0.25, "repeated_line_share": 0.4, "word_length": 1.5}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS, SIGNS = b"#*$%&|<>", b"!?"
_WORD = re.compile(rb"[^\x20\x09-\x0D]")


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a run of three words found at least twice in the text."""
    if len(words) < 3:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(word, len(seen)) for word in words], np.int64)
    pairs = ids[:-1] * len(seen) + ids[1:]
    if len(seen) >= 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1]
    runs = pairs[:-1] * len(seen) + ids[2:]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(runs, twice))
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[starts + k] = True
    return int(covered.sum())


def measure(text: bytes | None) -> tuple[float, ...]:
    """COUNTS, then the measures in SLACK, of one text."""
    text = text or b""
    words, counts = text.split(), np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = int(len(text) - counts[128:192].sum() - counts[9:14].sum() - counts[32])
    symbols = int(counts[list(SYMBOLS)].sum())
    lines = text.split(b"\n")
    repeats = 0
    if len(lines) > 1:
        worded = [line for line in lines if _WORD.search(line)]
        repeats = len(worded) - len(set(worded))
    n, c = max(1, len(words)), max(1, chars)
    return (len(words), chars, symbols, repeats, repeated_words(words), symbols / c,
            counts[list(SIGNS)].sum() / n, counts[65:91].sum() / c, repeats / len(lines), chars / n)


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Judge every document of ``docs(doc_id, text, lang, source)``.

    Returns ``doc_id``, the COUNTS, ``base_failed`` (fewer than LEAST_WORDS words, or more than
    MOST_REPEATED_PERCENT of them in repeated runs), the measures, and ``kept``.

    A null text is empty and fails. A null language or source is a group of its own. Repeated rows
    and null doc_ids keep their rows; other columns are ignored.
    """
    names = [*COUNTS, *SLACK]

    def produce(texts, ids, langs, sources):
        table = list(zip(*map(measure, texts)))
        return {"doc_id": ids, "lang": langs, "source": sources} | dict(zip(names, table))

    kinds = ", ".join([f"{c} long" for c in COUNTS] + [f"{m} double" for m in SLACK])
    named = docs.select("doc_id", "text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    measured = map_texts(named, produce, f"doc_id {id_type(docs)}, lang string, source string, {kinds}", ("doc_id", "lang", "source"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed).checkpoint()
    limits = join_small(measured, group_limits(measured).checkpoint(), ["lang", "source"])
    usual = [F.coalesce(F.col(m) <= F.col(f"most_{m}"), F.lit(True)) for m in SLACK]
    within = usual[0]
    for one in usual[1:]:
        within = within & one
    return limits.select("doc_id", *COUNTS, "base_failed", *SLACK, (~F.col("base_failed") & within).alias("kept"))


def group_limits(measured: DataFrame) -> DataFrame:
    """Upper limits ``most_<measure>`` per ``lang, source``, from sketches of texts that pass the base rules."""
    own = (measured.groupBy("lang", "source")
           .agg(F.count_if(~F.col("base_failed")).alias("n"),
                *[F.kll_sketch_agg_double(F.when(~F.col("base_failed"), F.col(m))).alias(m) for m in SLACK]).checkpoint())
    merged = [F.kll_merge_agg_double(m).alias(m) for m in SLACK]
    by_lang = own.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    overall = own.agg(F.sum("n").alias("n"), *merged)

    def limited(sketches: DataFrame, level: str, keys: list[str]) -> DataFrame:
        def limit(m: str):
            low, middle, high = (F.kll_sketch_get_quantile_double(F.col(m), F.lit(rank)) for rank in (0.1, 0.5, 0.75))
            return F.when(F.col("n") > 0, F.greatest(middle + SPREADS * (middle - low), high) + SLACK[m]).alias(m)
        return sketches.select(*keys, F.struct("n", *map(limit, SLACK)).alias(level))

    levels = (limited(own, "own", ["lang", "source"]).join(limited(by_lang, "language", ["lang"]), "lang")
              .withColumn("_all", F.lit(1)).join(limited(overall, "corpus", []).withColumn("_all", F.lit(1)), "_all"))
    return levels.select("lang", "source", *[
        F.when(F.col("own.n") >= LEAST_TEXTS, F.col(f"own.{m}")).when(F.col("language.n") >= LEAST_TEXTS, F.col(f"language.{m}"))
        .otherwise(F.col(f"corpus.{m}")).alias(f"most_{m}") for m in SLACK])
