"""Running and recent totals within a key, when one key may hold a large share of the rows.

``sum(x) OVER (PARTITION BY key ORDER BY time)`` sends every row of a key to one
task.  Here a key is cut into hours, and no task holds more than the moments of
one hour of it:

1. rows of one key and moment are added up first, each task its own part of them;
2. a small table of totals per key and hour gives what came before an hour, and
   what the whole hours within the span hold;
3. inside an hour, one pass gives the total up to each moment.  The hour that lies
   exactly one span earlier is moved on by the span, so that a second pass, from
   its end, gives what is left of it at the same moment;
4. the three parts are joined back to the rows by key and moment, a join that
   adaptive execution splits where a moment holds very many rows.

Rows of one key and moment share their values, as with a ``RANGE`` frame.  Nulls
among the values are skipped.  Rows without a time come before all others: later
totals include them, recent values do not, and their own values cover just them.
Rows without a key are one key.  Nothing runs until the result is used.

The version of a key that held at a row's time is such a total too: the greatest
of all versions up to then, compared by when they began.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.spec import RunningColumns, SpecError, TableSpec, VersionColumns

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR
#: How a value is taken from rows, how parts of it are merged, and how two columns of parts are.
_FUNCTIONS = {
    "sum": (F.sum, F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "count": (F.count, F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "min": (F.min, F.min, F.least),
    "max": (F.max, F.max, F.greatest),
}


def _micros(time: Column, kind: str) -> Column:
    """Microseconds since 1970 by the value's own clock, whatever the session's time zone."""
    if kind == "timestamp":
        return F.unix_micros(time)
    day = F.unix_date(time.cast("date")) * F.lit(_DAY)
    if kind == "date":
        return day
    if kind != "timestamp_ntz":
        raise SpecError(f"running columns need a date or timestamp to go by, not {kind}")
    seconds = 60 * F.minute(time) + F.extract(F.lit("SECOND"), time)
    return day + F.hour(time) * F.lit(_HOUR) + (seconds * 1_000_000).cast("bigint")


def with_running(df: DataFrame, spec: RunningColumns) -> DataFrame:
    """``df`` with the columns of ``spec`` after its own."""
    asked = [(name, *of, False) for name, of in spec.totals.items()] + [(name, *of, True) for name, of in spec.recent.items()]
    taken = {c.lower() for c in df.columns}
    clash = [name for name, *_ in asked if name.lower() in taken]
    unknown = sorted({function for _, function, _, _ in asked} - set(_FUNCTIONS))
    if clash or unknown or spec.days < 1:
        raise SpecError(f"running columns: names taken {clash}, unknown functions {unknown}, days {spec.days}")
    span = 24 * spec.days
    take, merge, join = ([_FUNCTIONS[function][i] for _, function, _, _ in asked] for i in range(3))
    parts = [f"v{i}" for i in range(len(asked))]

    of_moment = [f(F.col(column)).alias(p) for f, (_, _, column, _), p in zip(take, asked, parts)]
    moments = df.groupBy(F.col(spec.key).alias("key"), F.col(spec.order).alias("time")).agg(*of_moment)
    kinds = {f.name: f.dataType for f in moments.schema}
    moments = moments.withColumn("at", _micros(F.col("time"), kinds["time"].simpleString())).withColumn("within", F.pmod("at", F.lit(_HOUR)))
    moments = moments.withColumn("hour", F.expr(f"(at - within) div {_HOUR}")).drop("at")

    hours = moments.groupBy("key", "hour").agg(*(f(p).alias(p) for f, p in zip(merge, parts)))
    by_hour = Window.partitionBy("key").orderBy(F.col("hour").asc_nulls_first())
    before, whole = by_hour.rowsBetween(Window.unboundedPreceding, -1), by_hour.rangeBetween(1 - span, -1)
    outside = [
        F.when(F.col("hour").isNotNull(), f(p).over(whole if recent else before)).alias(f"{p}_outside")
        for f, p, (*_, recent) in zip(merge, parts, asked)
    ]
    hours = hours.select("key", "hour", *outside)

    left = moments.where("hour IS NOT NULL").withColumn("hour", F.col("hour") + span).withColumn("old", F.lit(True))
    both = moments.withColumn("old", F.lit(False)).unionByName(left)
    in_hour = Window.partitionBy("key", "hour")
    forward, backward = in_hour.orderBy("within"), in_hour.orderBy(F.desc("within"))
    inside = []
    for f, p, (*_, recent) in zip(merge, parts, asked):
        inside.append(f(F.when(~F.col("old"), F.col(p))).over(forward).alias(f"{p}_upto"))
        if recent:
            inside.append(f(F.when(F.col("old"), F.col(p))).over(backward).alias(f"{p}_left"))
    found = both.select("key", "time", "hour", "old", *inside).where(~F.col("old")).alias("m").join(
        hours.alias("h"), F.col("m.key").eqNullSafe(F.col("h.key")) & F.col("m.hour").eqNullSafe(F.col("h.hour"))
    )
    values = []
    for merged, p, (*_, recent) in zip(join, parts, asked):
        pieces = [F.col(f"{p}_outside"), F.col(f"{p}_upto")] + [F.col(f"{p}_left")] * recent
        values.append(reduce(merged, pieces).cast(kinds[p]).alias(p))
    found = found.select("m.key", "m.time", *values)

    same = F.col(f"r.`{spec.key}`").eqNullSafe(F.col("f.key")) & F.col(f"r.`{spec.order}`").eqNullSafe(F.col("f.time"))
    added = [F.col(f"f.{p}").alias(name) for p, (name, *_) in zip(parts, asked)]
    return df.alias("r").join(found.alias("f"), same).select("r.*", *added)


def with_versions(df: DataFrame, versions: DataFrame, spec: VersionColumns) -> DataFrame:
    """``df`` with the values of the version that held at each row's time; null where none did."""
    clash = {c.lower() for c in df.columns} & {name.lower() for name in spec.values}
    if clash:
        raise SpecError(f"version columns: names taken {sorted(clash)}")
    compared = [F.col(spec.since), *map(F.col, spec.values.values())]
    version = F.struct(*(c.alias(f"c{i}") for i, c in enumerate(compared)))
    known = versions.where(F.col(spec.since).isNotNull()).select(spec.key, F.col(spec.since).alias(spec.order), version.alias("_version"))
    both = df.withColumn("_is_row", F.lit(True)).unionByName(known, allowMissingColumns=True)
    held = with_running(both, RunningColumns(spec.key, spec.order, totals={"_held": ("max", "_version")}))
    values = [F.col(f"_held.c{i}").alias(name) for i, name in enumerate(spec.values, 1)]
    return held.where("_is_row").select(*(F.col(f"`{c}`") for c in df.columns), *values)


def with_added_columns(spark: SparkSession, df: DataFrame, entry: TableSpec) -> DataFrame:
    """``df`` with the columns that an entry defines for its select list; other tables are views by their names."""
    if entry.running:
        df = with_running(df, entry.running)
    if entry.versions:
        df = with_versions(df, spark.table(entry.versions.table), entry.versions)
    return df
