"""Licenses in documents, found through the positional index of their rarest words.

The key phrase of each license passage is looked up by its words with the highest inverse document
frequency; where their positions agree, the whole phrase is verified, and the words around it are
compared with the passage's own at the same relative positions. Which phrases follow each other
then tells licenses apart that share most of their text. All native DataFrame work.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtally.llm.decontamination import exact_matches
from jobtally.llm.license_texts import LICENSES, PASSAGES, REACH

# Phrases that name a license by themselves, and that license; their places are counted.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find licenses in every whole document.

    Returns ``doc_id, n_words``; ``n_base, first_word, last_word``: how many places name one of
    NAMES, and the first and last word (from 0) where one starts; ``base_labels``, the licenses
    named there; ``labels``, all licenses found, both sorted and comma-joined; and ``score``, the
    share of the best matching passage's words that stand around its key phrase (0: none found).

    A license is found where its first phrase stands, the phrase it needs starts within the next
    REACH words, and the phrase that would make it another license doesn't.

    Null and empty texts have no words and no licenses. Repeated rows each get a row; documents
    without a doc_id are counted but not searched. Other columns are ignored.
    """
    windows = docs.sparkSession.createDataFrame(
        [(phrase, phrase.split(), [str(k)]) for k, (phrase, _) in enumerate(PASSAGES)],
        "phrase string, terms array<string>, items array<string>")
    found = exact_matches(docs, windows)
    named = F.filter("found", lambda x: x["phrase"].isin(*NAMES))
    starts = F.transform(named, lambda x: x["start"].cast("long"))
    return found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _labels((label, F.array_contains(named["phrase"], phrase)) for phrase, label in NAMES.items()).alias("base_labels"),
        F.when(F.size("found") > 0, _labels((label, _licensed(*phrases)) for label, *phrases in LICENSES)).otherwise("").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", _likeness)), F.lit(0.0)).alias("score"))


def _labels(judged) -> Column:
    """The labels whose condition holds, distinct, sorted and comma-joined."""
    held = F.array(*[F.when(condition, F.lit(label)) for label, condition in judged])
    return F.array_join(F.array_sort(F.array_distinct(F.array_compact(held))), ",")


def _licensed(first: str, needed: str, barred: str) -> Column:
    """Whether ``first`` stands somewhere with ``needed``, but not ``barred``, in the REACH words after it."""
    def follows(place: Column, phrase: str) -> Column:
        return F.exists("found", lambda x: (x["phrase"] == phrase) & x["start"].between(place["start"], place["start"] + REACH))

    def holds(place: Column) -> Column:
        right = place["phrase"] == first
        if needed:
            right = right & follows(place, needed)
        return right & ~follows(place, barred) if barred else right

    return F.exists("found", holds)


def _likeness(match: Column) -> Column:
    """Share of a passage's words that stand where the match puts them."""
    share = F.lit(0.0)
    for phrase, passage in PASSAGES:
        terms = re.findall("[0-9a-z]+", passage.lower())
        first = match["start"] - " ".join(terms).split(phrase)[0].count(" ")
        share = F.when(match["phrase"] == phrase, _agreeing(terms, first) / len(terms)).otherwise(share)
    return share


def _agreeing(terms: list[str], first: Column) -> Column:
    """How many of the terms stand in ``words`` in their order from ``first`` on."""
    return F.size(F.filter(F.array(*map(F.lit, terms)), lambda term, k: F.get("words", first + k) == term))
