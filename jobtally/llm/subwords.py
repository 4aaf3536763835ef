"""Byte-level BPE of whole texts, with the ids of frequent words remembered per worker."""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPECIAL = "<|endoftext|>"
# Words whose ids a worker remembers: about 200 MB. Later words are encoded each time they occur.
REMEMBERED = 600_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class SubwordEncoder:
    """Token ids of a text exactly as ``byte_bpe_50k.json`` gives them.

    The vocabulary never joins a space that starts a word to what stands before it, so the text is
    cut there and each piece is encoded once. ``widths`` holds the number of bytes of each id.
    """

    def __init__(self, folder: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self._fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.size, self.end = self._full.get_vocab_size(), self._full.token_to_id(SPECIAL)
        self.widths = np.zeros(self.size, np.int64)
        self.widths[list(ranks.values())] = [len(word) for word in ranks]
        self.widths[self.end] = len(SPECIAL)
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Unsigned 32-bit ids of a text; no special tokens are added."""
        if SPECIAL in text:
            return np.array(self._full.encode(text, add_special_tokens=False).ids, "<u4")
        pieces = _pieces(text)
        parts = list(map(self._known.get, pieces))
        if None in parts:
            fresh = self._encode_all(list(dict.fromkeys(p for p, ids in zip(pieces, parts) if ids is None)))
            parts = [fresh[p] if ids is None else ids for p, ids in zip(pieces, parts)]
            if len(self._known) < REMEMBERED:
                self._known |= fresh
        return np.frombuffer(b"".join(parts), "<u4")

    def encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        """The same ids for many texts at once: each distinct word after a space is encoded only once."""
        plain = [SPECIAL not in text and not _ODD_SPACE.search(text) for text in texts]
        cut = [text.partition(" ") for text, even in zip(texts, plain) if even]
        words = pc.split_pattern(pa.array([rest or None for _, _, rest in cut], pa.large_string()), " ")
        met = words.flatten().dictionary_encode()
        ids = np.array(self._fast.encode_ordinary("".join(" " + word for word in met.dictionary.to_pylist())), "<u4")
        ends = np.cumsum(pc.binary_length(met.dictionary).to_numpy() + 1)
        cuts = np.searchsorted(np.cumsum(self.widths[ids]), ends, "right")
        found = pa.LargeListArray.from_arrays(pa.array(np.append(0, cuts)), pa.array(ids)).take(met.indices)
        flat, starts = found.values.to_numpy(), found.offsets.to_numpy()[words.offsets.to_numpy()].tolist()
        later = (flat[start:end] for start, end in zip(starts, starts[1:]))
        return [np.concatenate([self.encode(text.partition(" ")[0]), next(later)]) if even else self.encode(text)
                for text, even in zip(texts, plain)]

    def _encode_all(self, pieces: list[str]) -> dict[str, bytes]:
        """Encode several pieces as one text; the widths of its ids tell which belong to which."""
        ids = np.array(self._fast.encode_ordinary("".join(pieces)), "<u4")
        ends = np.cumsum([len(p.encode()) for p in pieces])
        cuts = (4 * np.searchsorted(np.cumsum(self.widths[ids]), ends, "right")).tolist()
        data = ids.tobytes()
        return {p: data[start:end] for p, start, end in zip(pieces, [0, *cuts], cuts)}


_ODD_SPACE = re.compile(r" (?=\s|$)")


def _pieces(text: str) -> list[str]:
    """Cut a text before each space that is followed by something other than white space."""
    if _ODD_SPACE.search(text):
        return re.split(r"(?= \S)", text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


@functools.cache
def encoder(folder: str) -> SubwordEncoder:
    """The worker's encoder; its memory of words lasts from task to task."""
    return SubwordEncoder(folder)
