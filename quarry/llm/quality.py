"""Host-level quality rules with an empirical beta prior.

Every document is measured and held against the rules.  A host's failure rate
is shrunk towards the rate of all hosts: a beta prior, fitted to the hosts'
rates by their mean and variance, stands for documents already seen, so a host
with few documents isn't judged by one bad page.  The verdict on the host then
joins back to its documents:

* a document that fails a base rule goes, whatever its host;
* on a host whose rate is over ``watch`` a document that fails any rule goes;
* on a host whose rate is over ``block`` every document goes.

All of it is DataFrame functions.  A null text has no words and fails; rows
without a host are judged as one host.  Rows are judged as they are, repeated
ones included; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import new_work_dir

_SPACE = r"[\x20\x09-\x0D]+"
_NO_SPACE = r"[^\x20\x09-\x0D]"
_SYMBOLS = r"[#*$%&|<>]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _repeated(windows: Column) -> Column:
    """Positions covered by 3-word windows that occur twice or more."""

    def covered(ordered: Column) -> Column:
        same = lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"])
        twice = F.filter(ordered, lambda x, i: F.coalesce(same(x, i), F.lit(False)) | F.coalesce(F.get(ordered, i + 1)["h"] == x["h"], F.lit(False)))
        places = F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
        return F.size(F.array_distinct(F.flatten(places)))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(ordered, covered))


def measures(text: Column) -> Column:
    """A struct of counts over the whole text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_NO_SPACE))

    def of_words(own: Column) -> Column:
        windows = F.transform(
            F.slice(own, 1, F.greatest(F.size(own) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(own, i + 1), F.get(own, i + 2))
        )
        return F.struct(
            F.size(own).cast("long").alias("n_words"),
            F.length(F.array_join(own, "")).cast("long").alias("word_chars"),
            _let(windows, _repeated).cast("long").alias("n_repeat_words"),
        )

    own = _let(F.array_remove(F.split(text, _SPACE), ""), of_words)
    dup = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    return _let(
        F.struct(own.alias("w"), dup.alias("l")),
        lambda x: F.struct(
            x["w"]["n_words"].alias("n_words"),
            x["w"]["word_chars"].alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
            x["l"]["n"].cast("long").alias("n_lines"),
            x["l"]["dup"].cast("long").alias("n_dup_lines"),
            x["w"]["n_repeat_words"].alias("n_repeat_words"),
        ),
    )


def judge(
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_symbols_per_word: float = 0.2,
    max_dup_lines: float = 0.3,
    word_length: tuple[float, float] = (2.0, 15.0),
    watch: float = 0.3,
    block: float = 0.8,
    carry: Sequence[str] | None = None,
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """One row per document: ``doc`` (a struct of the columns to carry, all by default), ``m`` (its measures), ``base_failed``, ``failed``, ``host_rate`` and ``kept``."""
    spark = docs.sparkSession
    doc = F.struct(*(docs[c] for c in (docs.columns if carry is None else carry)))
    measured = docs.select(doc.alias("doc"), F.col(host_col).alias("host"), measures(F.col(text_col)).alias("m"))
    words = F.col("m.n_words")
    base = (words < min_words) | (100 * F.col("m.n_repeat_words") > max_repeat_percent * words)
    soft = (
        (F.col("m.n_symbols") > max_symbols_per_word * words)
        | (F.col("m.n_dup_lines") > max_dup_lines * F.col("m.n_lines"))
        | ~(F.col("m.word_chars") / F.greatest(words, F.lit(1))).between(*word_length)
    )
    path = new_work_dir(spark, "measures")
    measured.withColumn("base_failed", base).withColumn("failed", F.col("base_failed") | soft).write.parquet(path)
    measured = spark.read.parquet(path)

    hosts = measured.groupBy("host").agg(F.count("*").alias("n"), F.count_if("failed").alias("bad"))
    rate = F.col("bad") / F.col("n")
    seen = hosts.agg(F.sum("bad") / F.sum("n"), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    mean, spread, noise = (float(x or 0) for x in seen)
    # What the hosts' rates vary beyond chance tells how much the prior weighs, two documents at least.
    between = max(spread - mean * (1 - mean) * noise, 1e-6)
    prior = max(mean * (1 - mean) / between - 1, 2.0)
    hosts = hosts.select(F.col("host").alias("h"), ((F.col("bad") + prior * mean) / (F.col("n") + prior)).alias("host_rate"))
    judged = measured.join(hosts, F.col("host").eqNullSafe(F.col("h")))
    out = F.col("base_failed") | (F.col("failed") & (F.col("host_rate") > watch)) | (F.col("host_rate") > block)
    return judged.select("doc", "m", "base_failed", "failed", "host_rate", (~out).alias("kept"))
