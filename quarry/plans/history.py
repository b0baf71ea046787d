"""Keeping delivered extracts current: upserts, overlap merges and late rows.

Daily extracts deliver new versions of rows (corrections of ledger entries,
changed accounts).  A current table keeps, per key, the version with the
latest version time; a history table keeps all versions with their time spans.
Both are updated in place run by run: applying a run costs a write of its
delivery, not a rewrite of the table, and reading resolves only the keys that
runs since the last compaction touched.  Readers never write, and see a table
before or after a change.  :func:`merge_run` is the copy-on-write
variant for small tables, and :func:`latest_per_key` rebuilds the table
from any set of runs at once, which gives the same rows because the latest
version wins whatever the order.  Resolution is one aggregation per key
with map-side partial aggregation, so a key with many versions never lands
whole in one place.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from quarry.operators.ranking import previous_within_key
from quarry.sinks import files, fs, versions


def _orderable(t: DataType) -> bool:
    if isinstance(t, MapType):
        return False
    if isinstance(t, ArrayType):
        return _orderable(t.elementType)
    if isinstance(t, StructType):
        return all(_orderable(f.dataType) for f in t.fields)
    return True


def version_rank(df: DataFrame, keys: Sequence[str], order: str, ties: Sequence[str] = ()) -> list[str]:
    """The columns that tell which of a key's versions is the latest, most important first."""
    first = [order, *ties]
    return first + sorted(f.name for f in df.schema.fields if f.name not in {*keys, *first} and _orderable(f.dataType))


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str, *, ties: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order``.

    Versions that tie on ``order`` are told apart by ``ties``, then by the
    row's other orderable columns, taken by name (greatest wins, nulls
    lowest), so the same versions always give the same row, whatever the
    column order and however often a run is applied.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    ranks = version_rank(df, keys, order, ties)
    best = F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.struct(*[F.col(f"`{c}`") for c in ranks]))
    return df.groupBy(*keys).agg(best.alias("_v")).select(*keys, *[F.col(f"_v.`{c}`").alias(c) for c in others])


def merge_run(
    spark: SparkSession, target: str, delivered: DataFrame, key: str | Sequence[str], order: str
) -> files.WriteResult:
    """Upsert one run's delivered rows into the current table at ``target``, copy on write.

    The whole table is rewritten, which suits small tables; for large ones
    :class:`CurrentTable` writes only the run's delivery.

    The new table replaces the old one only once it is complete.  Merging
    the same run again leaves the table unchanged, since its versions are
    already there and win or lose the same way.
    """
    fs.restore(spark, target.rstrip("/").rsplit("/", 1)[0])
    if fs.exists(spark, target):
        current = spark.read.parquet(target)
        merged = current.unionByName(delivered.select(*current.columns))
    else:
        merged = delivered
    # The new table is complete on storage before the old one is replaced.
    parent, name = target.rstrip("/").rsplit("/", 1)
    fresh = fs.staging_path(parent, f"{name}-next")
    result = files.write_parquet(spark, latest_per_key(merged, key, order), fresh)
    fs.publish(spark, fresh, target)
    return files.WriteResult(target, result.rows)


RUN = "_run"
# Keys touched by the stored runs up to this count are broadcast when the
# table is read, so the base is scanned without a shuffle.
BROADCAST_KEYS_MAX = 5_000_000


def _renamed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}") for c in df.columns])


def _same_key(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in keys])


@dataclass(frozen=True)
class RunTable:
    """A stored table that runs' deliveries extend, one version for each run.

    A version (see :mod:`quarry.sinks.versions`) names a base and the runs that
    count besides it.  Deliveries given together are stored in one pass, in one
    data folder whose rows name their run, and then committed run by run; so
    the table can be read as it was after any of them.  A run applied again takes
    the place of its earlier delivery.  Subclasses say what the rows of a table are.
    """

    path: str
    key: tuple[str, ...]
    order: str

    def _now(self, spark: SparkSession, number: int | None = None) -> versions.Version | None:
        return versions.current(spark, self.path) if number is None else versions.read(spark, self.path, number)

    def applied_runs(self, spark: SparkSession) -> list[str]:
        """Run ids that count besides the base, in the order applied."""
        now = self._now(spark)
        return [r for d in now.content["deliveries"] for r in d["runs"]] if now else []

    def apply_run(self, spark: SparkSession, run_id: str, delivered: DataFrame) -> int:
        """Apply one run's delivered rows; return how many rows it delivered."""
        return self._apply(spark, [run_id], delivered.withColumn(RUN, F.lit(run_id)))[run_id]

    def apply_runs(self, spark: SparkSession, deliveries: Sequence[tuple[str, str]]) -> dict[str, int]:
        """Apply Parquet deliveries ``(run id, folder)`` in the order given; return the rows of each.

        All are read and stored in one pass.  Folder names must differ.
        """
        deliveries = list(deliveries)
        if not deliveries:
            return {}
        names = {path.rstrip("/").rsplit("/", 1)[1]: run for run, path in deliveries}
        if len(names) != len(deliveries):
            raise ValueError("two deliveries have folders of the same name")
        schema = spark.read.parquet(deliveries[0][1]).schema
        rows = spark.read.schema(schema).parquet(*[path for _, path in deliveries])
        folder = F.url_decode(F.element_at(F.split("_metadata.file_path", "/"), -2))
        of = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
        return self._apply(spark, [run for run, _ in deliveries], rows.select("*", of[folder].alias(RUN)))

    def _apply(self, spark: SparkSession, runs: list[str], delivered: DataFrame) -> dict[str, int]:
        now = self._now(spark)
        data = versions.new_data(self.path)
        files.write_parquet(spark, delivered, f"{self.path}/{data}")
        stored = spark.read.parquet(f"{self.path}/{data}")
        content = now.content if now else {"base": None, "deliveries": []}
        facts = self._facts(spark, content, runs, stored)
        states = []
        for i, run in enumerate(runs):
            kept = [d | {"runs": [r for r in d["runs"] if r != run]} for d in content["deliveries"] if d["data"] != data]
            added = {"data": data, "runs": runs[: i + 1]}
            content = {"base": content["base"], "deliveries": [d for d in kept if d["runs"]] + [added], "run": run} | facts[run]
            states.append(content)
        versions.commit_all(spark, self.path, states, now)
        return {run: facts[run]["delivered"] for run in runs}

    def _facts(self, spark: SparkSession, content: dict, runs: list[str], stored: DataFrame) -> dict[str, dict]:
        """What each run's version says about it."""
        counts = {r[RUN]: r["count"] for r in stored.groupBy(RUN).count().collect()}
        return {run: {"delivered": counts.get(run, 0)} for run in runs}

    def withdraw_runs(self, spark: SparkSession, runs: Sequence[str]) -> None:
        """Take runs back out: the table reads as if they had never been applied.

        One commit for all; runs that do not count change nothing.  A run that
        has been folded into the base cannot be told from it any more.
        """
        now = self._now(spark)
        gone = set(runs).intersection(self.applied_runs(spark))
        if not gone:
            return
        left = [d | {"runs": [r for r in d["runs"] if r not in gone]} for d in now.content["deliveries"]]
        versions.commit(spark, self.path, {"base": now.content["base"], "deliveries": [d for d in left if d["runs"]]}, now)

    def _parts(self, spark: SparkSession, content: dict) -> tuple[DataFrame | None, DataFrame | None]:
        """The base, and the delivered rows that count besides it."""
        base = spark.read.parquet(f"{self.path}/{content['base']}") if content["base"] else None
        parts = []
        for d in content["deliveries"]:
            rows = spark.read.parquet(f"{self.path}/{d['data']}")
            parts.append(rows.where(F.col(RUN).isin(d["runs"])).drop(RUN))
        return base, reduce(DataFrame.unionByName, parts) if parts else None

    def _rows(self, spark: SparkSession, base: DataFrame | None, delivered: DataFrame | None) -> DataFrame:
        raise NotImplementedError

    def _state(self, spark: SparkSession, content: dict) -> DataFrame:
        return self._rows(spark, *self._parts(spark, content))

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The table's rows, now or in an earlier version."""
        now = self._now(spark, version)
        if now is None:
            raise FileNotFoundError(f"no run has been applied to {self.path}")
        if not now.content["base"] and not now.content["deliveries"]:  # every run was withdrawn
            first = versions.read(spark, self.path, versions.numbers(spark, self.path)[0])
            return self._state(spark, first.content).limit(0)
        return self._state(spark, now.content)

    def compact(self, spark: SparkSession) -> int:
        """Fold all runs into a new base; return its row count, -1 if there was nothing to fold."""
        now = self._now(spark)
        if now is None or not now.content["deliveries"]:
            return -1
        data = versions.new_data(self.path)
        rows = files.write_parquet(spark, self._state(spark, now.content), f"{self.path}/{data}").rows
        versions.commit(spark, self.path, {"base": data, "deliveries": [], "rows": rows}, now)
        return rows


@dataclass(frozen=True)
class CurrentTable(RunTable):
    """The latest version of every key: the one with the greatest ``order`` over all runs.

    Exact repeated rows are one version, and versions tied on ``order`` are told
    apart as in :func:`latest_per_key`, or by the columns of ``ties`` first.
    Each version of the table knows its row count and how many rows are its
    run's, found from the keys that the run touched.
    """

    ties: tuple[str, ...] = ()

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, self.order, ties=self.ties)

    def _rows(self, spark: SparkSession, base: DataFrame | None, delivered: DataFrame | None) -> DataFrame:
        """The base with newer versions put in, and new keys added.

        The base is read in full once, and its key columns once more to tell
        new keys from known ones.  Latest delivered versions are broadcast up
        to ``BROADCAST_KEYS_MAX`` of them, so the base is not shuffled.
        """
        if delivered is None:
            return base
        latest = self._latest(delivered)
        if base is None:
            return latest
        few = delivered.count() <= BROADCAST_KEYS_MAX or latest.select(*self.key).count() <= BROADCAST_KEYS_MAX
        small = F.broadcast if few else (lambda df: df)
        new, known = _renamed(latest, "_new_"), base.select(*self.key)
        columns = base.columns
        rank = version_rank(base, self.key, self.order, self.ties)
        newer = F.struct(*[F.col(f"`_new_{c}`").alias(c) for c in rank]) > F.struct(*[F.col(f"`{c}`") for c in rank])
        matched = base.withColumn("_base", F.lit(True)).join(small(new.withColumn("_found", F.lit(True))), _same_key(base, new, self.key, "_new_"), "left")
        use_new = F.col("_found").isNotNull() & newer
        resolved = matched.select(*[F.when(use_new, F.col(f"`_new_{c}`")).otherwise(F.col(f"`{c}`")).alias(c) for c in columns])
        touched = _renamed(known.join(small(new), _same_key(known, new, self.key, "_new_"), "left_semi"), "_old_")
        added = latest.join(small(touched), _same_key(latest, touched, self.key, "_old_"), "left_anti")
        return resolved.unionByName(added.select(*columns))

    def _facts(self, spark: SparkSession, content: dict, runs: list[str], stored: DataFrame) -> dict[str, dict]:
        delivered = {run: f["delivered"] for run, f in super()._facts(spark, content, runs, stored).items()}
        before = [d | {"runs": [r for r in d["runs"] if r not in runs]} for d in content["deliveries"]]
        earlier = {"base": content["base"], "deliveries": [d for d in before if d["runs"]]}
        known = self._state(spark, earlier) if earlier["base"] or earlier["deliveries"] else None
        if earlier["deliveries"] == content["deliveries"] and "rows" in content:
            total = content["rows"]
        else:  # a run is applied again, or others were withdrawn: count what is left
            total = known.count() if known is not None else 0

        rank = version_rank(stored.drop(RUN), self.key, self.order, self.ties)
        version = F.struct(*[F.col(f"`{c}`") for c in rank])
        place = F.create_map(*[F.lit(x) for i, run in enumerate(runs) for x in (run, i)])[F.col(RUN)]
        best = stored.groupBy(*self.key, place.alias("_no")).agg(F.max(version).alias("_best"))
        if known is not None:
            keys = _renamed(stored.select(*self.key).distinct(), "_new_")
            touched = known.join(keys, _same_key(known, keys, self.key, "_new_"), "left_semi")
            best = best.unionByName(touched.select(*self.key, F.lit(-1).alias("_no"), version.alias("_best")))
        # A key has one row for each run here, however often a run repeats it.
        so_far = Window.partitionBy(*self.key).orderBy("_no").rowsBetween(Window.unboundedPreceding, -1)
        seen = best.withColumn("_seen", F.max("_best").over(so_far)).where("_no >= 0")
        new = F.col("_seen").isNull()
        per_run = seen.groupBy("_no").agg(F.count_if(new).alias("new"), F.count_if(new | (F.col("_best") >= F.col("_seen"))).alias("own"))
        found = {r["_no"]: r for r in per_run.collect()}
        facts = {}
        for i, run in enumerate(runs):
            total += found[i]["new"] if i in found else 0
            facts[run] = {"delivered": delivered[run], "rows": total, "run_rows": found[i]["own"] if i in found else 0}
        return facts

    def states(self, spark: SparkSession) -> list[tuple[str, int, int]]:
        """``(run id, rows right after it, rows that are its own)`` for every run applied, in order."""
        found = [versions.read(spark, self.path, n).content for n in versions.numbers(spark, self.path)]
        return [(c["run"], c["rows"], c["run_rows"]) for c in found if "run" in c]


@dataclass(frozen=True)
class HistoryTable(RunTable):
    """Every delivered version of every key, with the time span in which it held.

    A version holds from its ``order`` time (``valid_from``) to the key's next
    later one among all delivered versions (``valid_to``, null for the latest).
    Versions that differ only in ``stamp``, the column that names the run, are
    one, as the first run delivered it.  A late version splits the span it falls
    into.  Spans are stored in the base and worked out anew only for the keys
    that later runs touched.
    """

    stamp: str = "load_date"

    def _rows(self, spark: SparkSession, base: DataFrame | None, delivered: DataFrame | None) -> DataFrame:
        if delivered is None:
            return base
        plain = delivered.withColumnRenamed(self.order, "valid_from")
        kept = None
        if base is not None:
            touched = _renamed(plain.select(*self.key).distinct(), "_new_")
            same = _same_key(base, touched, self.key, "_new_")
            kept = base.join(touched, same, "left_anti")
            plain = plain.unionByName(base.join(touched, same, "left_semi").select(*plain.columns))
        distinct = [c for c in plain.columns if c != self.stamp]
        found = plain.groupBy(*distinct).agg(F.min(self.stamp).alias(self.stamp))
        # The next later time is the previous one in falling order; no key is gathered in one task.
        falling = F.expr("-timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', valid_from)")
        times = found.select(*self.key, "valid_from").distinct().withColumn("_falling", falling)
        spans = _renamed(previous_within_key(spark, times, list(self.key), "_falling", ["valid_from"]).drop("_falling"), "_s_")
        on = _same_key(found, spans, self.key, "_s_") & (found["valid_from"] == spans["_s_valid_from"])
        columns = [*[c for c in distinct if c != "valid_from"], "valid_from", F.col("_s_prev_valid_from").alias("valid_to"), self.stamp]
        rows = found.join(spans, on).select(*columns)
        return rows if kept is None else kept.unionByName(rows)


def daily_deliveries(
    src: DataFrame, columns: Sequence[str], date_column: str, first_run: dt.date, last_run: dt.date,
    run_time: str = "02:30:00.000000",
) -> DataFrame:
    """Rows that daily ``equal`` runs from ``first_run`` to ``last_run`` deliver, with their run's stamp.

    Run day ``D`` delivers the rows whose date expression equals ``D - 1``,
    stamped ``<D>T<run_time>``; so each row's run follows from its own date
    and all runs are computed in one pass.
    """
    day = F.expr(date_column)
    first_cut, last_cut = first_run - dt.timedelta(days=1), last_run - dt.timedelta(days=1)
    stamp = F.concat(F.date_format(F.date_add(day, 1), "yyyy-MM-dd"), F.lit(f"T{run_time}"))
    return src.where(day.between(F.lit(first_cut), F.lit(last_cut))).select(
        *[F.col(c) for c in columns], stamp.alias("load_date")
    )


# Copies of one row made in one step; a row with more copies is cut into
# chunks of this size that are spread over tasks before they are expanded.
COPY_CHUNK_ROWS = 100_000


def merge_overlapping(
    extracts: Sequence[DataFrame], columns: Sequence[str], *, chunk_rows: int = COPY_CHUNK_ROWS
) -> DataFrame:
    """Merge extracts whose row sets overlap, listed in run order.

    A row (equal in all ``columns``) appears as often as in the extract that
    holds it most often, stamped with the ``load_date`` of the earliest
    extract holding it.  Counting is partial on the map side, so at most one
    row per distinct row and task is shuffled.  Copies are made where the
    counted row lies, except for a row with more than ``chunk_rows`` copies:
    it is cut into chunks of at most ``chunk_rows`` copies, spread over tasks,
    so no task holds or makes all copies of a row repeated without bound.
    """
    cols = list(columns)
    tagged = [e.select(*cols, "load_date", F.lit(i).alias("_run")) for i, e in enumerate(extracts)]
    allrows = reduce(DataFrame.unionByName, tagged)
    # The extracts are few and known here, so one aggregation counts each
    # extract's copies of a row side by side: a single shuffle of the rows.
    per_extract = [F.count_if(F.col("_run") == i) for i in range(len(tagged))]
    most = per_extract[0] if len(per_extract) == 1 else F.greatest(*per_extract)
    per_row = allrows.groupBy(*cols).agg(most.alias("_n"), F.min_by("load_date", "_run").alias("load_date"))

    def copies(df: DataFrame, n: str) -> DataFrame:
        return df.select(*cols, "load_date", F.explode(F.sequence(F.lit(1), F.col(n))).alias("_copy")).drop("_copy")

    chunk = F.lit(int(chunk_rows))
    small = per_row.where(F.col("_n") <= chunk)
    large = per_row.where(F.col("_n") > chunk).select(
        *cols, "load_date", "_n",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / chunk).cast("int"))).alias("_chunk"),
    )
    large = large.withColumn("_k", F.least(chunk, F.col("_n") - F.col("_chunk") * chunk))
    return copies(small, "_n").unionByName(copies(large.repartition("_chunk"), "_k"))


def late_rows(
    src: DataFrame, date_column: str, time_column: str, first_run: dt.date, last_run: dt.date,
    run_time: str = "02:30:00", columns: Sequence[str] = (),
) -> DataFrame:
    """Rows daily ``equal`` runs missed: they arrived after their run had extracted their day.

    The run responsible for a row is the one on the day after its date; the
    row is missed when ``time_column`` is later than that run's time.
    """
    day = F.expr(date_column)
    run_day = F.date_add(day, 1)
    run_ts = F.to_timestamp_ntz(F.concat(F.date_format(run_day, "yyyy-MM-dd"), F.lit(f" {run_time}")))
    first_cut, last_cut = first_run - dt.timedelta(days=1), last_run - dt.timedelta(days=1)
    hhmmss = run_time.replace(":", "")[:6]
    kept = src.where(day.between(F.lit(first_cut), F.lit(last_cut)) & (F.col(time_column) > run_ts))
    return kept.select(
        *[F.col(c) for c in columns],
        F.concat(F.date_format(run_day, "yyyyMMdd"), F.lit(f"_{hhmmss}")).alias("missed_run_id"),
    )


def rerun_missed(
    spark: SparkSession, job, table_name: str, missed: DataFrame, tables_source, *, datadir: str,
    run_time: str = "02:30:00.000000",
):
    """Repeat each missed run once, replacing its output and manifest line; returns the run results.

    ``missed`` holds a ``missed_run_id`` column (as :func:`late_rows` gives).
    Only the distinct run ids reach the driver (one per day at most), and all
    the repeated runs are extracted in one pass over the source.
    """
    from quarry.plans.backfill import backfill_days

    ids = [r[0] for r in missed.select("missed_run_id").distinct().collect()]
    days = [dt.datetime.strptime(rid[:8], "%Y%m%d").date() for rid in ids]
    return backfill_days(spark, job, table_name, days, tables_source, datadir=datadir, run_time=run_time)
