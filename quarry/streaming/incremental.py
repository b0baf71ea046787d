"""Continuous extracts of a growing source table.

Two shapes, both Structured Streaming jobs with their progress checkpointed,
so a stopped query resumes where it left off without losing or repeating
rows:

* :func:`start_incremental_extract`: every micro-batch is extracted like a
  run: the select list is applied, the batch is stamped with its run
  timestamp (the latest arrival time in the batch, or that of the
  delivery if no row has one) and written to a data folder of its own, which
  the output's next version names (see :mod:`quarry.sinks.versions`).  A batch
  that is repeated after a failure has the same id and the same rows, and takes
  the place of its first delivery, so each row is delivered once and readers
  never see half a batch.  The summary file has a line for each batch.
* :func:`start_daily_slices`: rows go to the slice of their booking day,
  one folder per day, whenever they arrive; a late row joins its day's
  folder.  The file sink's commit log makes each row appear once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.runs import RunContext
from quarry.operators.extract import project_select_list, stamp_load_date
from quarry.sinks import files, fs, versions


def _batch_writer(columns_query: str, alias: str, time_column: str, output_root: str, output_prefix: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Read twice, for its stamp and for its rows: keeping all columns of a batch costs far more.
        latest, rows = batch.agg(F.max(time_column), F.count("*")).collect()[0]
        if not rows:
            return
        if latest is None:  # no row of the batch has a time: it is stamped with that of its delivery
            latest = dt.datetime.now(dt.timezone.utc)
        run = RunContext.of(latest.strftime("%Y-%m-%dT%H:%M:%S.%f"))
        out = stamp_load_date(project_select_list(spark, batch, columns_query, alias=alias), run.rundate)
        data = versions.new_data(output_root)
        res = files.write_parquet(spark, out, f"{output_root}/{data}")
        now = versions.current(spark, output_root)
        done = [b for b in now.content["batches"] if b["batch"] != batch_id] if now else []
        done.append({"batch": batch_id, "data": data, "name": f"{output_prefix}_{run.run_id}_B{batch_id:06d}", "rows": res.rows})
        versions.commit(spark, output_root, {"batches": done}, now)
        lines = "".join(f"{b['name']}|{b['rows']}\n" for b in done)
        fs.write_small_text(spark, f"{output_root}/SUMMARY_{output_prefix}.txt", lines)

    return write_batch


def start_incremental_extract(
    stream: DataFrame,
    columns_query: str,
    output_root: str,
    checkpoint: str,
    *,
    table_alias: str,
    time_column: str,
    output_prefix: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the continuous extract of ``stream`` into ``output_root``."""
    w = stream.writeStream.foreachBatch(
        _batch_writer(columns_query, table_alias, time_column, output_root, output_prefix)
    ).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.queryName(f"extract_{output_prefix}_{uuid.uuid4().hex[:6]}").start()


def read_incremental_output(spark: SparkSession, output_root: str) -> DataFrame:
    """Everything the continuous extract has delivered by now."""
    now = versions.current(spark, output_root)
    if now is None:
        raise FileNotFoundError(f"no batch has been delivered to {output_root}")
    return spark.read.parquet(*[f"{output_root}/{b['data']}" for b in now.content["batches"]])


def start_daily_slices(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    *,
    date_expr: str,
    columns: list[str],
    day_column: str = "booked_day",
    available_now: bool = True,
) -> StreamingQuery:
    """Start writing ``stream`` into one folder per day of ``date_expr``."""
    day = F.expr(date_expr)
    sliced = stream.where(day.isNotNull()).select(day.alias(day_column), *[F.col(c) for c in columns])
    w = (
        sliced.writeStream.format("parquet")
        .partitionBy(day_column)
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_daily_slices(spark: SparkSession, output: str, columns: list[str], day_column: str = "booked_day") -> DataFrame:
    """All committed slices, the day first."""
    return spark.read.parquet(output).select(F.col(day_column).cast("date").alias(day_column), *columns)
