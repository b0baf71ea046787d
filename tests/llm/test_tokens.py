"""Token files and packing against plain encoding of whole texts."""

from __future__ import annotations

import functools
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm import packing, token_files
from quarry.llm.elias_fano import EliasFano, encode
from quarry.llm.tokens import PieceEncoder

WORD, BYTE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))

TEXTS = [
    None,
    "",
    " ",
    "one",
    "Plain words, and more words.\nA line  with   gaps \n\n and a tab\tend ",
    " it's 12 o'clock <|endoftext|> don't",
    "Two<|startoftext|> and <|EndOfText|> or <|endoftext|><|endoftext|>",
    "a b ́c é \x1c x \x85y 　 z",
    "Éière ça où 漢字 🙂 🙂🙂 " * 40,
    "long" * 3000,
    "½ cup ½½ 1½ a½ ½. 3 ½",
    "word " * 5000,
]


@functools.cache
def tokenizer(path):
    return Tokenizer.from_file(path)


encoder = functools.cache(PieceEncoder)


def whole(path, texts, end_id):
    tok = tokenizer(path)
    return [tok.encode(t or "", add_special_tokens=False).ids + [end_id] for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_pieces_equal_whole_texts(path):
    assert [t.tolist() for t in encoder(path).encode(TEXTS, 1)] == whole(path, TEXTS, 1)


def test_special_tokens_can_be_plain_text():
    tok = Tokenizer.from_file(BYTE)
    tok.encode_special_tokens = True
    got = PieceEncoder(BYTE, plain_specials=True).encode(TEXTS, 1)
    assert [t.tolist() for t in got] == [tok.encode(t or "", add_special_tokens=False).ids + [1] for t in TEXTS]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab A.,'s1½\n\t\r  ́é🙂<|>"), max_size=30), max_size=4))
def test_pieces_equal_whole_texts_for_any_spacing(texts):
    for path in (WORD, BYTE):
        assert [t.tolist() for t in encoder(path).encode(texts, 1)] == whole(path, texts, 1)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2**63), max_size=700), st.integers(0, 60), st.data())
def test_elias_fano_round_trip(values, shift, data):
    values = np.sort(np.array(values, np.uint64) >> np.uint64(shift))
    code = EliasFano(encode(values))
    assert code.slice(0, len(values)).tolist() == values.tolist()
    a = data.draw(st.integers(0, len(values)))
    b = data.draw(st.integers(a, len(values)))
    assert code.slice(a, b).tolist() == values[a:b].tolist()


def test_elias_fano_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 20_000))
    assert len(encode(ends)) * 8 / len(ends) < 2 + np.log2(1000) + 1.5


def test_token_files_round_trip(spark, out_dir):
    rows = [(i * 7 - 20, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (1, "same", "x"), (1, "same", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    token_files.write_corpus(docs, WORD, f"{out_dir}/c", end_id=1)
    got = [r.asDict() for r in token_files.read_corpus(spark, f"{out_dir}/c").collect()]
    got.sort(key=lambda r: r["start"])
    ids = [r["doc_id"] for r in got]
    assert ids[0] is None and ids[1:] == sorted(r[0] for r in rows if r[0] is not None)
    assert [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:i]) for i in range(len(got))]
    want = sorted((str(r[0]), crc(t)) for r, t in zip(rows, whole(WORD, [r[1] for r in rows], 1)))
    assert sorted((str(r["doc_id"]), r["ids_crc32"]) for r in got) == want
    assert all(crc(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == r["n_tokens"] for r in got)


def test_token_files_of_an_empty_table(spark, out_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_corpus(docs, WORD, f"{out_dir}/c", end_id=1)
    assert token_files.read_corpus(spark, f"{out_dir}/c").count() == 0


def test_packing_holds_each_token_once_with_little_padding(spark):
    rng = np.random.default_rng(3)
    texts = TEXTS + [" ".join(["word"] * int(n)) for n in rng.integers(1, 400, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "no id")], "doc_id long, text string").coalesce(1)
    got = packing.pack(docs, BYTE, length=256, block_tokens=20_000).collect()
    want = dict(enumerate(whole(BYTE, texts, 0))) | {None: whole(BYTE, ["no id"], 0)[0]}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.doc_tokens == len(want[r.doc_id]) and r.ids_crc32 == zlib.crc32(r.ids)
    for doc, ids in want.items():
        own = sorted(pieces[doc], key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == ids
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) <= 256
    total = sum(map(len, want.values()))
    assert len(sequences) * 256 - total < 256 * (total / 20_000 + 1)


def test_packing_balances_cost():
    lengths = np.random.default_rng(5).integers(1, 600, 3000)
    pieces, n = packing.place(lengths, 1024, 1.0, 1 / 1024)
    cost = np.zeros(n)
    for _, _, k, s, _ in pieces:
        cost[s] += k + k * k / 1024
    assert n == -(-int(lengths.sum()) // 1024)
    assert cost.std() / cost.mean() < 0.1


def test_packing_of_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), BYTE).count() == 0
