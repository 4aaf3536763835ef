"""Alignment of two tokenizers' tokens over the same texts.

Tokens of both tokenizers whose bytes overlap belong together. Every token points to the overlapping
token that reaches farthest right; following the pointers with doubled steps leads each
token to the last one of its group, which labels it. A word with the space before it never shares a token
with its neighbours in either vocabulary, so each distinct word of some megabytes of text is
encoded and aligned once and counted as often as it occurs.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtally.llm.subwords import SPLIT
from jobtally.llm.tables import id_type, map_texts

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
WINDOW = 1 << 20  # characters of one text cut into words at a time
TOGETHER = 1 << 22  # bytes of text whose distinct words are aligned together
HELD_PAIRS = 500_000  # most frequent id pairs that every task holds; the counts of others are joined
SUMS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_CUT = re.compile(r"(?<! )(?= \S)")
_ODD_SPACE = re.compile(r" (?=\s|$)")


class Tokenizers:
    """Both vocabularies and the bytes of their tokens."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, BYTE_BPE), "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self._a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_BPE))
        self._a_widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._a_widths[list(ranks.values())] = [len(word) for word in ranks]
        pieces = [self._b.id_to_piece(k) for k in range(self._b.get_piece_size())]
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self._b_widths = np.array([len(piece) for piece in self._b_bytes], np.int64)
        self._names = np.arange(max(len(self._a_widths), len(pieces))).astype("S")

    def align(self, words: list[str]) -> Words:
        """Align words that each begin with a space."""
        a = [self._a.encode_ordinary(word) for word in words]
        b = self._b.encode([word[1:] for word in words], num_threads=1)
        same = np.array([b"".join(map(self._b_bytes.__getitem__, ids)) == word.encode() for word, ids in zip(words, b)], bool)
        a, b = ([ids if kept else [] for ids, kept in zip(side, same)] for side in (a, b))
        return Words(a, b, same, self._a_widths, self._b_widths, self._names)


class Words:
    """Aligned words: per word its tokens, groups and linked id pairs.

    ``same`` tells whether both token sequences spell the word; one that doesn't has no tokens.
    """

    def __init__(self, a: list[list[int]], b: list[list[int]], same: np.ndarray, a_widths: np.ndarray, b_widths: np.ndarray,
                 names: np.ndarray):
        self.same, self.n_a, self.n_b = same, np.array([*map(len, a)], np.int64), np.array([*map(len, b)], np.int64)
        a_ids, b_ids = (np.array([i for ids in side for i in ids], np.int64) for side in (a, b))
        a_ends, b_ends = np.cumsum(a_widths[a_ids]), np.cumsum(b_widths[b_ids])
        a_word, b_word = np.repeat(np.arange(len(a)), self.n_a), np.repeat(np.arange(len(b)), self.n_b)

        last = last_tokens(a_ends, b_ends)
        self.n_groups = np.bincount(b_word[last[len(a_ids):] == np.arange(len(a_ids), len(last))], minlength=len(a))
        self._texts = group_texts(names[np.concatenate([a_ids, b_ids])], last, len(a_ids), np.concatenate([a_word, b_word]), len(a))

        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")  # each overlap of two tokens ends where the first of them does
        ends = ends[np.diff(ends, prepend=0) > 0]
        from_a, from_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        self.pairs = a_ids[from_a] << 32 | b_ids[from_b]
        self.n_links = np.bincount(a_word[from_a], minlength=len(a))
        self._link_starts = np.concatenate([[0], np.cumsum(self.n_links)])

    def digest(self, numbers: np.ndarray) -> str:
        """SHA-256 of the groups of consecutive words, given by their numbers, as text."""
        found = hashlib.sha256()
        for start in range(0, len(numbers), WINDOW):
            found.update(b";" * (start > 0) + b";".join(map(self._texts.__getitem__, numbers[start:start + WINDOW].tolist())))
        return found.hexdigest()

    def links(self, number: int, chosen: np.ndarray) -> np.ndarray:
        """The id pairs of one word's chosen links."""
        start, end = self._link_starts[number:number + 2]
        return self.pairs[start:end][chosen[start:end]]

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Sums of ``values``, one for each link, by word."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self._link_starts])


def last_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """The last token of each token's group, by pointer jumping; tokens of b are numbered after those of a.

    Both sequences tile the same bytes. Of two tokens that end together, the one of b is last.
    """
    in_b = np.searchsorted(b_ends, a_ends)  # the token of b with the last byte of each token of a
    in_a = np.searchsorted(a_ends, b_ends)
    own = np.arange(len(b_ends)) + len(a_ends)
    farthest = np.concatenate([in_b + len(a_ends), np.where(a_ends[in_a] > b_ends, in_a, own)])
    while True:
        doubled = farthest[farthest]
        if np.array_equal(doubled, farthest):
            return farthest
        farthest = doubled


def group_texts(ids: np.ndarray, last: np.ndarray, n_a: int, word: np.ndarray, words: int) -> list[bytes]:
    """Per word ``a1,a2|b1;a3|b2``: the ids (as text) of each group, those of a first."""
    side = np.arange(len(ids)) >= n_a
    order = np.lexsort((side, last))
    after = np.full(len(ids), b";", "S1")
    same_group = last[order][1:] == last[order][:-1]
    after[:-1][same_group] = np.where(side[order][1:] == side[order][:-1], b",", b"|")[same_group]
    parts = np.char.add(ids[order], after).tolist()
    cuts = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=words))]).tolist()
    return [b"".join(parts[start:end])[:-1] for start, end in zip(cuts, cuts[1:])]


@functools.cache
def tokenizers(folder: str) -> Tokenizers:
    return Tokenizers(folder)


def split_words(text: str) -> list[str]:
    """Cut a text that begins with a space before each space that starts a word."""
    if _ODD_SPACE.search(text):
        return [word for word in _CUT.split(text) if word]
    return [" " + word for word in text[1:].split(" ")]


def stretches(text: str) -> Iterator[str]:
    """The text after a space, in stretches that end between words."""
    text, start = " " + text, 0
    while start < len(text):
        cut = _CUT.search(text, start + WINDOW)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


class Portion:
    """Some texts as numbers of their distinct, aligned words."""

    def __init__(self, texts: list[int], numbers: list[np.ndarray], words: Words):
        self.texts, self.words, self.numbers = texts, words, np.concatenate(numbers)
        sizes = np.array([*map(len, numbers)])
        self._starts = np.cumsum(sizes) - sizes
        self.same = np.logical_and.reduceat(words.same[self.numbers], self._starts)
        self.times = np.bincount(self.numbers[np.repeat(self.same, sizes)], minlength=len(words.same))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value of each word, by text; 0 for texts that the tokens don't spell."""
        return np.add.reduceat(values[self.numbers], self._starts) * self.same

    def each(self) -> Iterator[tuple[int, np.ndarray]]:
        """Place and word numbers of every text that the tokens spell."""
        for k, same, numbers in zip(self.texts, self.same, np.split(self.numbers, self._starts[1:])):
            if same:
                yield k, numbers


def portions(texts: list[bytes | None], folder: str) -> Iterator[Portion]:
    """Align the distinct words of some megabytes of whole texts at a time; null and empty texts are left out."""
    held, places, size = [], [], 0
    numbers = defaultdict(int)
    numbers.default_factory = numbers.__len__
    for k, data in enumerate(texts):
        if data:
            parts = [np.array([*map(numbers.__getitem__, split_words(s))], np.int32) for s in stretches(data.decode("utf-8", "replace"))]
            held.append(np.concatenate(parts))
            places.append(k)
            size += len(data)
        if held and (size >= TOGETHER or k == len(texts) - 1):
            yield Portion(places, held, tokenizers(folder).align([*numbers]))
            held, places, size = [], [], 0
            numbers.clear()


def count_pairs(docs: DataFrame, folder: str) -> DataFrame:
    """How many links hold each pair of ids, over all texts: ``pair, n, best``.

    A pair is ``a << 32 | b``; ``best`` tells whether no other token of a is linked more often with b.
    """
    def produce(texts):
        pairs, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for portion in portions(texts, folder):
            found, place = np.unique(portion.words.pairs, return_inverse=True)
            n = np.bincount(place, np.repeat(portion.times, portion.words.n_links), len(found)).astype(np.int64)
            pairs.append(found[n > 0])
            times.append(n[n > 0])
        return {"pair": np.concatenate(pairs), "n": np.concatenate(times)}

    counts = (map_texts(docs, produce, "pair long, n long", columns=()).groupBy("pair").agg(F.sum("n").alias("n"))
              .withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)).checkpoint())
    return (counts.join(counts.groupBy("b").agg(F.max("n").alias("most")), "b")
            .select("pair", "n", (F.col("n") == F.col("most")).alias("best")).checkpoint())


def _most_frequent(counts: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs above a count that at most ``rows`` pairs reach, in order, with their counts and marks."""
    least, held = 1 << 62, 0
    for bits, size in sorted(counts.groupBy(F.length(F.bin("n"))).count().collect(), reverse=True):
        held += size
        if held > rows:
            break
        least = 1 << (bits - 1)
    table = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    return tuple(table[name].to_numpy() for name in ("pair", "n", "best"))


def align_tokens(docs: DataFrame, folder: str, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """Group and link the tokens of a byte-level BPE (a) and a piece vocabulary (b) in every text.

    Both encode a space and the text. Tokens that overlap in a byte are linked; linked tokens form
    groups. Returns ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links, n_best`` (links whose pair
    of ids is the most frequent of its id in b, ties included), ``count_sum`` (the frequencies of the
    links' pairs, added up) and ``groups_sha256``, the digest of ``a1,a2|b1;a3|b2,b3`` in ids.

    Null and empty texts, and those that the tokens of b don't spell byte by byte, have no tokens: zeros
    and an empty digest. Repeated rows are counted each; other columns are ignored. Tasks hold the
    counts of at most ``held_pairs`` frequent pairs; those of rare ones are joined.
    """
    counts = count_pairs(docs, folder)
    pairs, times, best = _most_frequent(counts, held_pairs)

    def produce(texts, ids):
        sums, digests, rare = np.zeros((len(texts), 6), np.int64), [""] * len(texts), [()] * len(texts)
        for portion in portions(texts, folder):
            words = portion.words
            place = np.minimum(np.searchsorted(pairs, words.pairs), max(len(pairs) - 1, 0))
            known = pairs[place] == words.pairs if len(pairs) else np.zeros(len(place), bool)
            held = (np.where(known, table[place] if len(table) else 0, 0) for table in (best, times))
            columns = [words.n_a, words.n_b, words.n_groups, words.n_links, *map(words.per_word, held)]
            sums[portion.texts] = np.column_stack([portion.sums(column) for column in columns])
            others = words.per_word(~known)
            for k, numbers in portion.each():
                digests[k] = words.digest(numbers)
                if others[numbers].any():
                    rare[k] = np.concatenate([words.links(n, ~known) for n in numbers[others[numbers] > 0]])
        return {"doc_id": ids, "rare": rare, "groups_sha256": digests, **{name: sums[:, k] for k, name in enumerate(SUMS)}}

    aligned = map_texts(docs, produce, f"doc_id {id_type(docs)}, {' long, '.join(SUMS)} long, groups_sha256 string, rare array<long>")
    aligned = aligned.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    others = (aligned.select("row", F.explode("rare").alias("pair")).join(counts, "pair")
              .groupBy("row").agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more_sum")))
    return aligned.join(others, "row", "left").select(
        "doc_id", *SUMS[:4], (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256")
