"""Secret scans on held-out findings.  Every credential here is made up for the test."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from quarry.llm import secrets


def made_up(rng, n):
    """Texts with one secret or one harmless value, and which it is."""
    hexed = lambda k: hashlib.sha256(str(rng.random()).encode()).hexdigest()[:k]
    key = lambda: "AKIA" + "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16))
    real = [lambda: f'token = "{hexed(40)}"', lambda: f"password={hexed(18)}", key, lambda: f"api_key: {hexed(32)}"]
    false = [
        lambda: f"order {rng.randrange(10**15, 10**16)}",
        lambda: f"commit {hexed(40)}",
        lambda: f"see docs/quarter/report/summary_{rng.randrange(2000, 2030)}",
        lambda: f"quarter_report_summary_{rng.randrange(2000, 2030)}",
    ]
    out = []
    for i in range(n):
        secret = rng.random() < 0.5
        out.append((i, f"the quarter report says {rng.choice(real if secret else false)()} in summary", secret))
    return out


def test_forest_tells_secrets_from_harmless_values(spark):
    rows = made_up(random.Random(5), 600)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, value string")
    got = {r.doc_id: r.is_secret for r in secrets.scan(docs).collect()}
    right = sum(got.get(i, False) == secret for i, _, secret in rows)
    assert right / len(rows) > 0.98


def test_reviewed_findings_train_the_forest(spark):
    rows = made_up(random.Random(6), 400)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    truth = spark.createDataFrame([(i, float(s)) for i, _, s in rows], "doc_id long, label double")
    reviewed = secrets.candidates(docs.where("doc_id < 300")).join(truth, "doc_id")
    got = {r.doc_id: r.is_secret for r in secrets.scan(docs.where("doc_id >= 300"), reviewed).collect()}
    assert sum(got.get(i, False) == s for i, _, s in rows[300:]) >= 97


def test_redaction_keeps_all_rows_and_other_text(spark):
    key = "AKIA" + "Q7" * 8
    texts = ["before " + key + " after " + key, None, "", "nothing here", "order 4041894974608795 " * 50 + "end"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[0], 1), (0, texts[0], 1)], "doc_id long, text string, word int")
    got = sorted(((r.doc_id, r.text) for r in secrets.redact(docs, secrets.scan(docs)).collect()), key=str)
    masked = "before [secret] after [secret]"
    assert got == sorted([(0, masked), (0, masked), (None, masked), *list(enumerate(texts))[1:]], key=str)


def test_secrets_within_longer_words(spark):
    key, letters, github = "AKIA" + "Q7" * 8, "AKIA" + "QRSTUVWX" * 2, "ghp_" + "a1B2c3" * 6
    texts = [
        f"clone https://user:{github}@github.com/team/project.git now",
        f"get https://host/path?key={key}&region=us-east",
        '{"api_key":"%s","env":"prod"}' % key,
        f"the key {letters} has no digit",
        "漢字" * 20_000 + f"({key})" + "、".join(["漢字", github, letters, "漢字"]) + "漢字" * 20_000,
    ]
    want = ["clone https://user:[secret]@github.com/team/project.git now", "get https://host/path?key=[secret]&region=us-east"]
    want += ['{"api_key":"[secret]","env":"prod"}', "the key [secret] has no digit"]
    want += ["漢字" * 20_000 + "([secret])漢字、[secret]、[secret]、漢字" + "漢字" * 20_000]
    rows = list(enumerate(texts)) + [(i + 10, t) for i, t, _ in made_up(random.Random(8), 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in secrets.redact(docs, secrets.scan(docs)).collect()}
    assert [got[i] for i in range(len(want))] == want


def test_a_value_is_described_by_its_own_field(spark):
    text = '{"password":"a1b2c3d4e5f6g7","secret_access_key":"h1i2j3k4l5m6n7","build":"20240215-0230"}'
    found = secrets.candidates(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    before = {r.value: r.before for r in found.collect()}
    assert before == {"a1b2c3d4e5f6g7": '"password":"', "h1i2j3k4l5m6n7": '"secret_access_key":"', "20240215-0230": '"build":"'}


def test_rare_secrets_are_learned_among_many_clear_cases(spark):
    rng = random.Random(9)
    texts = [f"order {rng.randrange(10**12, 10 ** rng.randrange(13, 30))}" for _ in range(3000)] + ["AKIA" + "Q7" * 8]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.scan(docs, max_labelled=20).where("is_secret").collect()
    assert [r.doc_id for r in found] == [3000]


def test_scan_in_a_session_that_observed_a_query(spark, out_dir):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    docs = spark.createDataFrame([(i, t) for i, t, _ in made_up(random.Random(7), 60)], "doc_id long, text string")
    secrets.scan(docs).write.parquet(f"{out_dir}/found")
    assert spark.read.parquet(f"{out_dir}/found").where("is_secret").count() > 0


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.scan(docs).count() == 0 and secrets.redact(docs, secrets.scan(docs)).count() == 0
