import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobtally.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def whole():
    """Encodes a whole text by both libraries: ids and end bytes, or nothing where they don't spell it."""
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [k for k in range(256) if k not in letters]
    byte = {chr(k): k for k in letters} | {chr(256 + n): k for n, k in enumerate(others)}

    def encode(text):
        ids = a.encode(" " + text, add_special_tokens=False).ids
        a_bytes = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids]
        pieces = b.encode(text, out_type=str) if text else []
        b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(b.piece_to_id(p)) else p.replace("▁", " ").encode() for p in pieces]
        if not text or b"".join(b_bytes) != (" " + text).encode() or b"".join(a_bytes) != (" " + text).encode():
            return [], []
        return tuple(list(zip(side, ends(parts))) for side, parts in ((ids, a_bytes), (b.encode(text), b_bytes)))

    return encode


def ends(parts):
    total = 0
    for part in parts:
        total += len(part)
        yield total


def plain(a, b):
    """Links by comparing all pairs of spans, and the groups as text."""
    spans = [[(i, start, end) for (i, end), start in zip(side, [0, *[e for _, e in side]])] for side in (a, b)]
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    cuts = sorted({e for _, e in a} & {e for _, e in b})
    groups = ["|".join(",".join(str(i) for i, s, e in side if low < e <= high) for side in spans)
              for low, high in zip([0, *cuts], cuts)]
    return links, groups


LETTERS = st.text(alphabet=st.sampled_from(list("abthe'sé1!  \n\t 　ß|<>/日▁\r‍")), max_size=40)


@settings(max_examples=400, deadline=None)
@given(text=LETTERS)
def test_words_align_like_whole_texts(whole, text):
    a, b = whole(text)
    links, groups = plain(a, b)
    for portion in alignment.portions([text.encode()], FOLDER):
        words = portion.words
        assert [int(portion.sums(c)[0]) for c in (words.n_a, words.n_b, words.n_groups, words.n_links)] == [len(a), len(b), len(groups), len(links)]
        found = {k: words.digest(numbers) for k, numbers in portion.each()}
        assert found == ({0: hashlib.sha256(";".join(groups).encode()).hexdigest()} if a else {})


def test_long_texts_are_cut_between_words(monkeypatch):
    texts = [b"the theatre  and the\n rest " * 30, None, b"", b"x" * 200 + b" y"]

    def sums():
        return [(p.texts, p.sums(p.words.n_links).tolist(), [p.words.digest(n) for _, n in p.each()]) for p in alignment.portions(texts, FOLDER)]

    whole_texts = sums()
    monkeypatch.setattr(alignment, "WINDOW", 7)
    assert sums() == whole_texts


def test_words_of_a_few_megabytes_are_held_at_a_time():
    texts = [b"the theatre " * 400_000] * 3
    assert [p.texts for p in alignment.portions(texts, FOLDER)] == [[0], [1], [2]]


@pytest.mark.parametrize("held_pairs", [0, 20, 500_000])
def test_counts_cover_the_corpus(spark, whole, held_pairs):
    texts = [None, "", "The theatre, naïve  and <|endoftext|> <s>", "bad ▁ sign the the", "日本語 the theatre", "the theatre " * 40, "the theatre " * 40, "x" * 300]
    rows = [*enumerate(texts), (None, "no id theatre")]
    want, counts = [], Counter()
    for doc_id, text in rows:
        a, b = whole(text or "")
        links, groups = plain(a, b)
        counts.update(links)
        want.append((doc_id, a, b, links, groups))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS pair", "2 AS n", "3 AS rare")
    got = {tuple(r) for r in alignment.align_tokens(docs, FOLDER, held_pairs).collect()}
    assert got == {(i, len(a), len(b), len(g), len(ls), sum(counts[x] == most[x[1]] for x in ls), sum(counts[x] for x in ls),
                    hashlib.sha256(";".join(g).encode()).hexdigest() if a else "") for i, a, b, ls, g in want}
    assert alignment.align_tokens(docs.limit(0), FOLDER).count() == 0
