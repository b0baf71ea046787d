"""Secret scans: a wide search for candidates, then a random forest that removes the false ones.

A candidate is any run of at least ``MIN_LENGTH`` letters, digits and ``_ + / -``
that holds a digit or a key with its vendor's prefix; a word such as a URL or
compact JSON may have many.  Most are no secrets: order and card numbers,
digests, paths, names with a year.  The forest judges each by its length, its
changes between kinds of characters, the share that dictionary words cover, a
vendor's prefix, signs of a path, and the text beside it.

It is trained from labelled findings.  A caller may pass reviewed ones; else the
clear cases of the corpus itself serve: an access key with its vendor's prefix
or a mixed value assigned to a secret's name is one, while plain numbers, paths,
digests named as such and values made of dictionary words are not.  At most
``max_labelled`` different ones are used, up to half of them from each class, so
a class that is rare in a large corpus is still learned.  If they hold only one
class, clear cases keep their own label, and other findings are taken for secrets.

All of it is DataFrame functions and Spark's own forest.  Null and empty texts
have no candidates; rows without an id and repeated rows are scanned as they
are; an empty table gives no findings.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import new_work_dir

MIN_LENGTH = 12
_SPACE = r"[\x20\x09-\x0D]+"
#: The text since the last run, a run, and a little of what follows.  ``=`` is part of a run only as its padding.
_RUN = r"(?s)\G(.*?)(?<![A-Za-z0-9_+/\-])([A-Za-z0-9_+/\-]{%d,}+(?:={1,2}(?![A-Za-z0-9_+/\-=]))?)(?=(.{0,8}))" % MIN_LENGTH
_SECRET_NAME = r"(?i)(secret|token|passw(or)?d|pwd|api_?key|access_?key|credential|private_?key|auth)"
_DIGEST_NAME = r"(?i)(sha-?\d*|md5|commit|checksum|digest|hash|uuid|revision|build|version)"
#: Prefixes that vendors give to their keys.
_VENDOR = (
    r"(?<![A-Za-z0-9])(AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{30,}|sk_live_[A-Za-z0-9]{16,}|xox[abprs]-[A-Za-z0-9-]{10,}"
    r"|AIza[A-Za-z0-9_\-]{30,})(?![A-Za-z0-9])"
)
_FEATURES = ["length", "changes", "digits", "upper", "distinct", "covered", "vendor", "path", "secret_name", "digest_name", "assigned"]


def candidates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, row_key, word_no, run_no, value, before, after)``, one row per candidate."""
    able = lambda c: c.rlike("[0-9]") | c.rlike(_VENDOR)

    def place(own: Column) -> Column:
        near = lambda w, i: F.struct(
            i.alias("word_no"),
            w.alias("word"),
            F.concat_ws(" ", F.get(own, i - 2), F.get(own, i - 1)).alias("words_before"),
            F.get(own, i + 1).alias("word_after"),
        )
        some = F.transform(own, lambda w, i: F.when((F.length(w) >= MIN_LENGTH) & able(w), near(w, i)))
        return F.filter(some, lambda x: x.isNotNull())

    def runs(groups: Column) -> Column:
        gaps, values, rest = (groups[c] for c in ("gaps", "values", "rest"))
        # A name may be a run itself, so the text before a value reaches over the last one.
        beside = lambda i: F.concat(F.coalesce(F.get(gaps, i - 1), F.lit("")), F.coalesce(F.get(values, i - 1), F.lit("")), F.get(gaps, i))
        every = F.transform(values, lambda v, i: F.struct(i.alias("run_no"), v.alias("value"), beside(i).alias("beside"), F.get(rest, i).alias("rest")))
        return F.filter(every, lambda x: able(x["value"]))

    own = F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), _SPACE), "")
    found = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("row_key"), F.inline(F.transform(F.array(own), place)[0])
    )
    groups = F.struct(*(F.regexp_extract_all("word", F.lit(_RUN), F.lit(i)).alias(c) for i, c in enumerate(("gaps", "values", "rest"), 1)))
    found = found.select("doc_id", "row_key", "word_no", "words_before", "word_after", F.inline(F.transform(F.array(groups), runs)[0]))
    # Another field of the same word says nothing about this one.
    field = F.regexp_extract("beside", r"(?s)[,;&?{}]([^,;&?{}]*+)$", 1)
    before = F.when(F.col("beside").rlike("[,;&?{}]"), field).otherwise(F.concat_ws(" ", F.when(F.col("run_no") == 0, F.col("words_before")), "beside"))
    after = F.concat_ws(" ", "rest", "word_after")
    return found.select("doc_id", "row_key", "word_no", "run_no", "value", before.alias("before"), after.alias("after"))


def dictionary(docs: DataFrame, *, min_count: int = 5, text_col: str = "text") -> DataFrame:
    """Lower-case letter words of four letters or more that the corpus uses ``min_count`` times."""
    word = F.explode(F.split(F.lower(text_col), r"[^\p{L}]+")).alias("part")
    return docs.select(word).where(F.length("part") >= 4).groupBy("part").count().where(F.col("count") >= min_count).select("part")


def features(found: DataFrame, known: DataFrame) -> DataFrame:
    """The forest's columns for each candidate."""
    value, before = F.col("value"), F.col("before")
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / F.length("value")
    # Few distinct values hold a word at all, so their parts meet the dictionary on their own.
    parts = found.select("value").distinct().select("value", F.explode(F.expr(r"regexp_extract_all(lower(value), '(\\p{L}{4,})', 1)")).alias("part"))
    covered = parts.join(known, "part").groupBy(F.col("value").alias("v")).agg(F.sum(F.length("part")).alias("letters"))
    rows = found.join(covered, value == F.col("v"), "left").drop("v")
    return rows.select(
        *found.columns,
        F.length("value").cast("double").alias("length"),
        share(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])").alias("changes"),
        share("[0-9]").alias("digits"),
        share("[A-Z]").alias("upper"),
        (F.size(F.array_distinct(F.split("value", ""))) / F.length("value")).alias("distinct"),
        (F.coalesce("letters", F.lit(0)) / F.length("value")).alias("covered"),
        value.rlike(_VENDOR).cast("double").alias("vendor"),
        (F.regexp_count("value", F.lit("/")) + F.col("after").rlike(r"^(\\|\.[a-z]{2,4}\b)").cast("int")).cast("double").alias("path"),
        before.rlike(_SECRET_NAME).cast("double").alias("secret_name"),
        before.rlike(_DIGEST_NAME).cast("double").alias("digest_name"),
        before.rlike(r"[=:]\s*[\"']?$").cast("double").alias("assigned"),
    )


def _clear_label() -> Column:
    """1 or 0 for candidates whose form or name settles what they are, else null."""
    real = (F.col("vendor") == 1) | (
        (F.col("secret_name") == 1) & (F.col("assigned") == 1) & (F.col("changes") > 0.2) & (F.col("covered") < 0.3)
    )
    false = F.col("value").rlike(r"^[0-9+/_\-]+$") | (F.col("covered") > 0.5) | (F.col("path") > 2) | (F.col("digest_name") == 1)
    return F.when(real, 1.0).when(false, 0.0)


def clear_cases(rows: DataFrame) -> DataFrame:
    """The candidates whose form or name settles what they are, with their ``label``."""
    return rows.withColumn("label", _clear_label()).where("label is not null")


def training_sample(cases: DataFrame, size: int) -> DataFrame:
    """Different cases, up to half of ``size`` from each label."""
    cases = cases.select(F.col("label").cast("double").alias("label"), *_FEATURES).distinct()
    some = lambda label: cases.where(F.col("label") == label).orderBy(F.xxhash64(*_FEATURES), *_FEATURES).limit(size // 2)
    return some(0.0).union(some(1.0))


def scan(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    *,
    max_labelled: int = 20_000,
    trees: int = 30,
    depth: int = 6,
    seed: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The candidates of all texts with their features, ``probability`` and ``is_secret``.

    ``labelled`` has the columns of :func:`candidates` and ``label``, 1 for a secret.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "candidates")
    candidates(docs, id_col=id_col, text_col=text_col).write.parquet(path)
    known = new_work_dir(spark, "dictionary")
    dictionary(docs, text_col=text_col).write.parquet(known)
    known = spark.read.parquet(known)
    path_rows = new_work_dir(spark, "features")
    features(spark.read.parquet(path), known).write.parquet(path_rows)
    rows = spark.read.parquet(path_rows)
    cases = clear_cases(rows) if labelled is None else features(labelled, known)
    sample = new_work_dir(spark, "cases")
    training_sample(cases, max_labelled).write.parquet(sample)
    cases = spark.read.parquet(sample)
    if cases.select("label").distinct().count() < 2:
        return rows.withColumn("probability", F.coalesce(_clear_label(), F.lit(1.0))).withColumn("is_secret", F.col("probability") > 0.5)
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(vectors.transform(cases))
    forest = forest.copy()  # without its training summary, which holds the session and can't be sent to tasks
    judged = forest.transform(vectors.transform(rows))
    return judged.select(
        *rows.columns, vector_to_array("probability")[1].alias("probability"), (F.col("prediction") == 1).alias("is_secret")
    )


def redact(docs: DataFrame, found: DataFrame, *, mask: str = "[secret]", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every confirmed secret of their own masked; all rows and columns stay."""
    own = found.where("is_secret").groupBy(F.col("row_key").alias("_row_key")).agg(F.collect_set("value").alias("_secrets"))
    joined = docs.join(own, F.xxhash64(docs[id_col], docs[text_col]) == F.col("_row_key"), "left")
    # The longest first, so that one secret within another leaves nothing behind.
    order = F.sort_array(F.transform("_secrets", lambda v: F.struct(F.length(v).alias("n"), v.alias("v"))), asc=False)
    masked = F.aggregate(order, docs[text_col], lambda text, x: F.replace(text, x["v"], F.lit(mask)))
    text = F.when(F.col("_secrets").isNull(), docs[text_col]).otherwise(masked)
    return joined.select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns))
