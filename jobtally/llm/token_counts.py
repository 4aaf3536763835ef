"""Token counts of parts of documents, from one encoding of each whole text.

A text is encoded once; the tokens' places in it are compared with the spans of its parts. A token
that crosses the border of a part is given out by an explicit rule.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobtally.llm.subwords import encoder
from jobtally.llm.tables import id_type, map_texts

# Who gets a token that crosses a border: the part with its first byte, the part with its last
# byte, or each part by its share of the token's bytes.
RULES = ("first", "last", "share")


def lines(text: str) -> list[tuple[int, int]]:
    """Spans (in characters) of a text's lines, line breaks included."""
    sizes = [len(line) + 1 for line in text.split("\n")]
    ends = np.minimum(np.cumsum(sizes), len(text)).tolist()
    return list(zip([0, *ends[:-1]], ends))


def tokens_before(widths: np.ndarray, places: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens of the given byte widths belong before each byte place."""
    edges = np.concatenate([[0], np.cumsum(widths)])
    if rule == "share":
        return np.interp(places, edges, np.arange(len(edges)))
    if rule == "first":
        return np.searchsorted(edges[:-1], places, "left")
    return np.searchsorted(edges[1:], places, "right")


def count_tokens(docs: DataFrame, tokenizers: str, rule: str = "first",
                 parts: Callable[[str], list[tuple[int, int]]] = lines) -> DataFrame:
    """Tokens of each part of each document.

    ``parts`` gives the spans of a text's parts in characters; they may overlap or leave gaps.
    Returns ``doc_id, part`` (from 0), ``start, end`` (characters) and ``n_tokens``, which is whole
    unless the rule is ``share``. The counts of parts that tile a text add up to its tokens.

    A null text is empty; an empty text is one empty line without tokens. Repeated rows and null
    doc_ids keep their own rows. Other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def produce(texts, ids):
        bpe, rows, made = encoder(tokenizers), [], []
        for k, data in enumerate(texts):
            data = data or b""
            text = data.decode("utf-8", "replace")
            spans = np.array(parts(text), np.int64).reshape(-1, 2)
            places = spans
            if not text.isascii():
                starts = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
                places = np.append(starts, len(data))[spans]
            before = tokens_before(bpe.widths[bpe.encode(text)], places, rule)
            rows.append(np.full(len(spans), k))
            made.append(np.column_stack([np.arange(len(spans)), spans, before[:, 1] - before[:, 0]]))
        table = np.concatenate(made)
        return {"doc_id": ids.take(pa.array(np.concatenate(rows))), "part": table[:, 0].astype(np.int32),
                "start": table[:, 1].astype(np.int64), "end": table[:, 2].astype(np.int64), "n_tokens": table[:, 3].astype(float)}

    return map_texts(docs, produce, f"doc_id {id_type(docs)}, part int, start long, end long, n_tokens double")
