"""Alignment against comparing the byte ranges of all tokens of whole texts."""

from __future__ import annotations

import functools
import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quarry.llm import alignment

BYTE, PIECE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [
    None, "", " ", "\n", "one", "hello world, tokenization", " two  spaces \n\n and\ta tab ", "don't 12 o'clock <|endoftext|> <s> <0x0A>",
    "é 漢字 🙂🙂 naïve", "a piece mark ▁ is no text", "long" * 2000, "word word " * 3000, "hello hello world",
]


@functools.cache
def byte_chars():
    """The bytes that characters stand for, as the tokenizers library spells texts with them; no text has the other bytes."""
    found = {}
    for code in [*range(0x800), *range(0x800, 0xD800, 61), *range(0xE000, 0x110000, 61)]:
        spelled = "".join(t for t, _ in ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code)))
        found.update(zip(spelled, chr(code).encode()))
    return found


@functools.cache
def tokenizers():
    tok = Tokenizer.from_file(BYTE)
    tok.encode_special_tokens = True
    return tok, SentencePieceProcessor(model_file=PIECE)


def tokens(texts):
    """Both tokenizers' ids of whole texts, with their bytes."""
    (tok, model), chars = tokenizers(), byte_chars()
    for text in texts:
        a = tok.encode(f" {text or ''}", add_special_tokens=False)
        a = [(i, bytes(chars[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        pieces = [(i, model.id_to_piece(i)) for i in model.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        spelled = all(b"".join(x for _, x in side) == f" {text}".encode() for side in (a, b))
        yield (a, b) if text and spelled else ([], [])


def expected(texts):
    docs, links = [], []
    for a, b in tokens(texts):
        ends = [{end: i for i, end in enumerate(accumulate(len(x) for _, x in side))} for side in (a, b)]
        groups, own, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            x, y = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(str(t) for t, _ in a[i:x]) + "|" + ",".join(str(t) for t, _ in b[j:y]))
            own.append((a[x - 1][0], b[y - 1][0]))
            i, j = x, y
        docs.append((len(a), len(b), ";".join(groups)))
        links.append(own)
    count = Counter(x for own in links for x in own)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    out = []
    for (n_a, n_b, groups), own in zip(docs, links):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        out.append((n_a, n_b, len(own), len(own), sum(count[x] == best[x[1]] for x in own), sum(count[x] for x in own), digest))
    return out, [g for _, _, g in docs]


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(1, 400), max_size=200, unique=True)] * 2)
def test_common_ends(one, two):
    one, two = sorted(one), sorted(two)
    a, b = alignment.common_ends(np.array(one, np.int64), np.array(two, np.int64))
    assert [(one[i], two[j]) for i, j in zip(a, b)] == [(x, x) for x in sorted({*one} & {*two})]


def test_documents_equal_comparing_all_tokens(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (4, "one", "x"), (4, "one", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3)
    want, groups = expected([r[1] for r in rows])
    got = alignment.align(docs, BYTE, PIECE).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((r[0], *w)) for r, w in zip(rows, want))
    with_groups = alignment.groups(docs, BYTE, PIECE).collect()
    assert sorted((str(r.doc_id), r.groups) for r in with_groups) == sorted((str(r[0]), g) for r, g in zip(rows, groups))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab A.,'s1½\n\t\r  ́é🙂<|>▁"), max_size=30), max_size=4))
def test_any_spacing(texts):
    found = alignment.aligner(BYTE, PIECE).align(texts) if texts else None
    assert not texts or [g.decode() for g in found.groups] == expected(texts)[1]


def test_no_rows(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), BYTE, PIECE).count() == 0
