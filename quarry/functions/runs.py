"""The run context: everything a run derives from its timestamp argument.

A run is named by the text it was started with, such as
``2024-02-15T02:30:00.000000``.  From it follow the wall-clock run time, the
cut-off day (the day before, T-1), the run id (to the second) and the names of
the run folder, the outputs and the summary file.  Each rule exists twice:
as a ``Column`` expression, to resolve many logged requests in one job, and
as a ``RunContext`` for the single run a job executes.  Both follow one regular
expression, so they agree.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted run timestamps: YYYY-MM-DD, optionally 'T' or one space and HH:MM,
# optionally :SS, optionally .f to .ffffff, then optionally Z or +HH:MM/-HH:MM.
# The offset is accepted but never applied: a run names wall-clock time.
RUN_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(?:Z|[+-]\d{2}:\d{2})?)?$"
)
_RUN_RE = re.compile(RUN_TIMESTAMP_PATTERN, re.ASCII)


def parse_run_ts(text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of a run argument, null when it is not valid.

    Surrounding white space makes a text invalid.  An impossible date or time
    (2024-02-30, 24:00) gives null rather than an error.
    """
    p = RUN_TIMESTAMP_PATTERN
    # Java's "$" also matches before a final line break, so rule breaks out.
    ok = text.rlike(p) & ~text.rlike("[\\r\\n\\u0085\\u2028\\u2029]")
    day = F.regexp_extract(text, p, 1)
    hm = F.regexp_extract(text, p, 2)
    ss = F.regexp_extract(text, p, 3)
    frac = F.regexp_extract(text, p, 4)
    norm = F.concat(
        day,
        F.lit(" "),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.lit(":"),
        F.when(ss == "", F.lit("00")).otherwise(ss),
        F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)),
    )
    return F.when(ok, norm.try_cast("timestamp_ntz"))


def cutoff_of(run_ts: Column) -> Column:
    """The cut-off day of a run: its wall-clock date minus one day."""
    return F.date_sub(F.to_date(run_ts), 1)


def run_id_of(run_ts: Column) -> Column:
    """``yyyyMMdd_HHmmss`` of the wall-clock run time; fractions are cut."""
    # As text: formatting functions would pass the time through the session's zone.
    return F.translate(F.substring(run_ts.cast("timestamp_ntz").cast("string"), 1, 19), " -:", "_")


def output_name_of(source_name: Column, table_name: Column, run_id: Column) -> Column:
    """``SOURCE_TABLE_<run id>``; null when any part is null."""
    return F.concat(F.upper(source_name), F.lit("_"), F.upper(table_name), F.lit("_"), run_id)


def folder_of(source_name: Column, run_id: Column) -> Column:
    """``raw/<source as written>_<run id>``."""
    return F.concat(F.lit("raw/"), source_name, F.lit("_"), run_id)


def summary_of(source_name: Column, run_id: Column) -> Column:
    """``SUMMARY_<SOURCE>_<run id>.txt``."""
    return F.concat(F.lit("SUMMARY_"), F.upper(source_name), F.lit("_"), run_id, F.lit(".txt"))


class RunTimestampError(ValueError):
    """The run argument is not a valid run timestamp."""


def parse_run_text(text: str) -> dt.datetime:
    """Python twin of :func:`parse_run_ts` for a single run argument."""
    m = _RUN_RE.fullmatch(text) if isinstance(text, str) else None
    if not m:
        raise RunTimestampError(f"not a run timestamp: {text!r}")
    day, hm, ss, frac = m.groups()
    try:
        d = dt.date.fromisoformat(day)
        hh, mm = (int(x) for x in (hm or "00:00").split(":"))
        micros = int((frac or "").ljust(6, "0") or 0)
        return dt.datetime(d.year, d.month, d.day, hh, mm, int(ss or 0), micros)
    except ValueError as exc:
        raise RunTimestampError(f"not a run timestamp: {text!r}") from exc


@dataclass(frozen=True)
class RunContext:
    """One run: the argument as given and what derives from it."""

    rundate: str
    run_ts: dt.datetime
    cutoff: dt.date
    run_id: str

    @classmethod
    def of(cls, rundate: str) -> "RunContext":
        ts = parse_run_text(rundate)
        return cls(
            rundate=rundate,
            run_ts=ts,
            cutoff=ts.date() - dt.timedelta(days=1),
            run_id=ts.strftime("%Y%m%d_%H%M%S"),
        )

    def folder_name(self, source_name: str) -> str:
        return f"{source_name}_{self.run_id}"

    def output_name(self, source_name: str, table_name: str) -> str:
        return f"{source_name.upper()}_{table_name.upper()}_{self.run_id}"

    def summary_name(self, source_name: str) -> str:
        return f"SUMMARY_{source_name.upper()}_{self.run_id}.txt"
