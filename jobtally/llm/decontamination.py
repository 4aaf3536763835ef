"""Benchmark passages in a training corpus, found through a positional inverted index.

Each window of consecutive benchmark words is looked up by its rarest terms: their postings
(document and word position) are shifted by the term's place in the window, and positions on which
all of them agree are candidates. Only postings of such rare terms are ever stored or shuffled;
frequent words are never looked up unless a window holds nothing else. Candidates are then compared
with the whole window in the document's own words. All of it is native DataFrame work.

Passages that were edited lightly are found too: of three rare terms two must stand near their
place, and then all words of the window but one.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtally.llm.tables import BROADCAST_ROWS, join_small

WINDOW = 10
ANCHORS = 2  # rarest terms looked up for each window
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str = "text") -> Column:
    """Lower-case (ASCII) runs of letters, digits and non-ASCII characters; none for a null text."""
    lower = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, GAP), "")


def benchmark_windows(benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """Distinct windows ``phrase, terms, items`` of ``benchmark(item_id, text)``.

    An item with fewer words is one window. An item without an id counts but can't be named.
    """
    n = F.size("terms")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), n - length + 1))
    return (benchmark.select("item_id", words().alias("terms")).where(n > 0)
            .select("item_id", "terms", F.explode(starts).alias("start"))
            .select("item_id", F.slice("terms", F.col("start"), F.lit(length)).alias("terms"))
            .groupBy("terms").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
            .select(F.array_join("terms", " ").alias("phrase"), "terms", "items"))


def numbered(windows: DataFrame) -> DataFrame:
    """Windows with a short ``window`` number in place of their phrase."""
    return windows.withColumn("window", F.xxhash64("phrase"))


def term_positions(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``term, doc_id, position`` (from 0) of the given terms."""
    held = docs.where("doc_id is not null").select("doc_id", F.posexplode(words()).alias("position", "term"))
    return join_small(held, terms, ["term"], "inner").select("term", "doc_id", "position")


def rarest_terms(docs: DataFrame, windows: DataFrame, anchors: int = ANCHORS, absent: int = 0) -> DataFrame:
    """``window, term, place, anchor, anchors`` for the rarest terms of each window that the corpus has.

    Windows with more than ``absent`` words that the corpus lacks can't occur and are left out.
    """
    terms = numbered(windows).select("window", F.posexplode("terms").alias("place", "term"))
    counts = term_positions(docs, terms.select("term").distinct().checkpoint()).groupBy("term").count().checkpoint()
    by_window = Window.partitionBy("window")
    return (terms.join(counts, "term", "left")
            .withColumn("absent", F.count_if(F.col("count").isNull()).over(by_window))
            .withColumn("anchor", F.row_number().over(by_window.orderBy(F.col("count").asc_nulls_last(), "place")))
            .where((F.col("absent") <= absent) & F.col("count").isNotNull() & (F.col("anchor") <= anchors))
            .select("window", "term", "place", "anchor", F.count("*").over(by_window).cast("int").alias("anchors")))


def candidate_starts(docs: DataFrame, windows: DataFrame, slack: int = 0) -> DataFrame:
    """``window, doc_id, start`` where all rarest terms of a window stand as they do in it.

    With ``slack``, each may be off by that many words from where the rarest one puts it: these are
    proximity matches, found without comparing the other words.
    """
    anchors = rarest_terms(docs, windows).checkpoint()
    postings = term_positions(docs, anchors.select("term").distinct().checkpoint()).checkpoint()
    starts = join_small(postings, anchors, ["term"], "inner").withColumn("start", F.col("position") - F.col("place"))
    if not slack:
        return (starts.groupBy("window", "doc_id", "start", "anchors").agg(F.expr("bit_or(shiftleft(1, anchor))").alias("met"))
                .where("met = shiftleft(2, anchors) - 2").select("window", "doc_id", "start"))
    block = F.floor(F.col("start") / (slack + 1))
    first = starts.where("anchor = 1").select("window", "doc_id", "anchors", "start", block.alias("block"))
    others = starts.select("window", "doc_id", "anchor", F.col("start").alias("other"),
                           F.explode(F.sequence(block - 1, block + 1)).alias("block"))
    return (first.join(others, ["window", "doc_id", "block"]).where(F.abs(F.col("start") - F.col("other")) <= slack)
            .groupBy("window", "doc_id", "start", "anchors").agg(F.count_distinct("anchor").alias("near"))
            .where("near = anchors").select("window", "doc_id", "start"))


def edited_starts(docs: DataFrame, windows: DataFrame, length: int = WINDOW) -> DataFrame:
    """``window, doc_id, start`` where a window may stand with one word changed, added or left out.

    Such an edit spares two of the three rarest terms and moves them apart by one word at most: they
    put the window at ``start`` or one word before it. So one of the two rarest is always there: only
    these are looked up, and the third, often a frequent word, is sought beside their postings.
    Places of unchanged windows are among these.
    """
    anchors = rarest_terms(docs, windows, ANCHORS + 1, absent=1).checkpoint()
    third = anchors.where(F.col("anchor") > ANCHORS).select("window", F.col("term").alias("third"), F.col("place").alias("third_place"))
    rarest = anchors.where(F.col("anchor") <= ANCHORS).join(third, "window", "left").checkpoint()
    start = F.col("position") - F.col("place")
    # Words from ``position - length`` on lie in ``near``; the third term's place in it follows from the start.
    place = F.col("start") + F.col("third_place") - F.greatest(F.col("position") - length, F.lit(0))
    beside = F.array_contains(F.slice("near", F.greatest(place, F.lit(1)), 2), F.col("third"))
    met = F.expr("shiftleft(1, anchor)").bitwiseOR(F.when(beside, 2 << ANCHORS).otherwise(0))
    return (join_small(postings_in_context(docs, rarest.select("term").distinct().checkpoint(), length), rarest, ["term"], "inner")
            .withColumn("start", F.explode(F.array(start, start + 1)))
            .groupBy("window", "doc_id", "start", "anchors").agg(F.bit_or(met).alias("met"))
            .where(f"bit_count(met) >= least(anchors, {ANCHORS})").select("window", "doc_id", "start"))


def postings_in_context(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Postings ``term, doc_id, position`` of the given terms, with the words up to ``reach`` places away in ``near``.

    The terms are broadcast; more than BROADCAST_ROWS of them take several passes over the documents.
    """
    held = docs.where("doc_id is not null").select("doc_id", words().alias("words")).select(
        "doc_id", "words", F.posexplode("words").alias("position", "term"))
    passes = 1 + terms.count() // BROADCAST_ROWS
    first = F.greatest(F.col("position") - reach, F.lit(0))
    return reduce(DataFrame.unionByName, [
        held.join(F.broadcast(terms.where(F.pmod(F.xxhash64("term"), F.lit(passes)) == k)), "term")
            .select("term", "doc_id", "position", F.slice("words", first + 1, 2 * reach + 2).alias("near")) for k in range(passes)])


def exact_matches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``doc_id, words, found``: the places where whole windows stand.

    ``windows(phrase, terms, items)`` must be cheap to read twice. ``found`` lists
    ``start, phrase, items``; it is empty where nothing is found.
    """
    return (_with_places(docs, windows, candidate_starts(docs, windows))
            .select("doc_id", "words", F.filter("places", _stands).alias("found")))


def _with_places(docs: DataFrame, windows: DataFrame, starts: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``doc_id, words, places``, the last with the windows that may stand there.

    Texts are split into words after the join, as lists of words take far more room in a shuffle.
    """
    places = join_small(starts, numbered(windows).select("window", "phrase", "items"),
                        ["window"], "inner").checkpoint()
    by_doc = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "phrase", "items")).alias("places"))
    joined = join_small(docs.select("doc_id", "text"), by_doc, ["doc_id"], "left", entries=places.count())
    none = F.expr("cast(array() as array<struct<start: int, phrase: string, items: array<string>>>)")
    return joined.select("doc_id", words().alias("words"), F.coalesce("places", none).alias("places"))


def _stands(match: Column) -> Column:
    """Whether the whole window stands in ``words`` at its start."""
    there = F.slice("words", F.greatest(match["start"], F.lit(0)) + 1, F.size(F.split(match["phrase"], " ")))
    return (match["start"] >= 0) & (F.array_join(there, " ") == match["phrase"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """Find every occurrence of a benchmark window in every document.

    Returns ``doc_id, n_words, n_hit`` (words inside any occurrence), ``n_items, items`` (ids of the
    benchmark items found, as text), ``contaminated``, and ``n_edited_items, edited_items``: the other
    items of which a window of full length stands there with one word changed, added or left out.

    Null and empty texts have no words and match nothing. Rows that repeat a doc_id are each
    compared with that document's candidates. A document without a doc_id is counted but not
    searched. Empty tables give no rows, or no hits; other columns are ignored.
    """
    def covered(match: Column) -> Column:
        return F.sequence(match["start"], match["start"] + F.size(F.split(match["phrase"], " ")) - 1)

    def edited(match: Column) -> Column:
        near = lambda term, k: F.array_contains(F.slice("words", F.greatest(match["start"] + k, F.lit(1)), 2), term)
        terms = F.split(match["phrase"], " ")
        return (match["start"] >= 0) & (F.size(terms) == length) & (F.size(F.filter(terms, near)) >= length - 1)

    windows = benchmark_windows(benchmark, length).checkpoint()
    found = _with_places(docs, windows, edited_starts(docs, windows, length)).select(
        "doc_id", "words", F.filter("places", _stands).alias("found"), F.filter("places", edited).alias("edited"))
    hits = found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.transform("found", covered)))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.col("found.items")))).alias("items"),
        F.array_sort(F.array_except(F.flatten(F.col("edited.items")), F.flatten(F.col("found.items")))).alias("edited_items"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
                       (F.col("n_hit") > 0).alias("contaminated"), F.size("edited_items").cast("long").alias("n_edited_items"), "edited_items")
