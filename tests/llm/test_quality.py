"""Text measures against plain Python, and verdicts on hosts."""

from __future__ import annotations

import re
from collections import Counter

from quarry.llm import quality


def measure(text):
    text = text or ""
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(own, own[1:], own[2:]))
    often = Counter(windows)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(own),
        "word_chars": sum(map(len, own)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}),
    }


TEXTS = [
    None,
    "",
    " \n\t",
    "a b c a b c a b",
    "x x x x",
    "one line\none line\n\n \n one line\r\n# * $ % & | < >",
    "é 漢字 🙂\x0b🙂\x0ca\x1cb \x85 c",
    "a b c d e a b c f a b d e a b",
    "the same words again and again\n" * 400,
    " ".join(f"w{i % 977}" for i in range(20_000)),
]


def test_measures_equal_plain_counts(spark):
    docs = spark.createDataFrame([(i, t, "h", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, source string, m int")
    got = {r.doc["doc_id"]: r.m.asDict() for r in quality.judge(docs).collect()}
    assert got == {i: measure(t) for i, t in enumerate(TEXTS)}


def test_verdicts_follow_text_and_host(spark):
    good = " ".join(f"word{i}" for i in range(80))
    noisy = " ".join(f"word{i}#" for i in range(80))
    rows = [(f"g{i}", good, "good") for i in range(300)] + [("g-noisy", noisy, "good"), ("g-short", "short", "good")]
    rows += [(f"b{i}", "bad", "bad") for i in range(300)] + [("b-fine", good, "bad")]
    rows += [(f"m{i}", noisy if i % 2 else good, "mixed") for i in range(200)]
    rows += [("new", "one bad page", "new"), ("fine", good, "fine"), ("none", good, None)]
    got = {r.doc["doc_id"]: r for r in quality.judge(spark.createDataFrame(rows, "doc_id string, text string, source string")).collect()}
    kept = {k for k, r in got.items() if r.kept}
    assert kept == {f"g{i}" for i in range(300)} | {"g-noisy"} | {f"m{i}" for i in range(0, 200, 2)} | {"fine", "none"}
    # One page says little about its host.
    assert got["new"].host_rate < 0.8 and got["b0"].host_rate > 0.95


def test_no_rows(spark):
    assert quality.judge(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
