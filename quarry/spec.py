"""Job specifications: a source, its settings and its table entries.

A specification is configuration, not data: a handful of settings and a
short list of table entries.  Values are compared exactly, as written; a
typo such as ``dialy`` is an error, never a silent fallback to some mode.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Allowed setting values, exactly as a specification must spell them.
EXTRACT_TYPES = ("full", "daily")
DATE_TYPES = ("equal", "less_than", "bigger_equal")
OUTPUT_FORMATS = ("parquet", "txt")
ENGINES = ("local", "dataflow")

# Problem codes reported for a table entry.
BAD_EXTRACT_TYPE = "bad_extract_type"
BAD_DATE_TYPE = "bad_date_type"
BAD_FORMAT = "bad_format"
BAD_ENGINE = "bad_engine"
BAD_SEPARATOR = "bad_separator"
DUPLICATE_ENTRY = "duplicate_entry"
UNKNOWN_TABLE = "unknown_table"
BAD_SELECT_LIST = "bad_select_list"
STAMP_COLLISION = "stamp_collision"
HEADER_MISMATCH = "header_mismatch"
BAD_DATE_COLUMN = "bad_date_column"


class SpecError(ValueError):
    """A specification or table entry that cannot be extracted."""

    def __init__(self, message: str, problems: Sequence[str] = ()):
        super().__init__(message)
        self.problems = tuple(problems)


@dataclass(frozen=True)
class SourceSpec:
    """Source-level settings shared by every table entry of a specification."""

    spec_id: int
    source_name: str
    project: str
    dataset: str
    environment: str | None = "prod"
    extract_type: str | None = "full"
    date_type: str | None = None
    extract_date: str | None = None
    output_format: str | None = "parquet"
    separator: str | None = "\t"
    engine: str | None = "local"
    datadir: str | None = None
    bucket: str | None = None
    destination: str | None = None

    @property
    def daily(self) -> bool:
        return self.extract_type == "daily"

    @property
    def dev(self) -> bool:
        """Only the exact value ``dev`` caps rows."""
        return self.environment == "dev"

    @property
    def schema_mode(self) -> str:
        """``string`` for the distributed engine's declared schema, else ``typed``."""
        return "string" if self.engine == "dataflow" else "typed"

    def problems(self) -> list[str]:
        """Source-level problem codes, as they apply to each of its entries."""
        out = []
        if self.extract_type not in EXTRACT_TYPES:
            out.append(BAD_EXTRACT_TYPE)
        if self.extract_type != "full" and self.date_type not in DATE_TYPES:
            out.append(BAD_DATE_TYPE)
        if self.output_format not in OUTPUT_FORMATS:
            out.append(BAD_FORMAT)
        if self.engine not in ENGINES:
            out.append(BAD_ENGINE)
        if self.output_format == "txt" and (self.separator is None or len(self.separator) != 1):
            out.append(BAD_SEPARATOR)
        return out


@dataclass(frozen=True)
class RunningColumns:
    """Columns computed along time within a key, for a select list to name.

    ``totals`` and ``recent`` map a new column's name to ``(function, column)``,
    the function being ``sum``, ``count``, ``min`` or ``max``.  Totals cover the
    key's rows up to each row's time, recent ones those of the last ``days``.
    """

    key: str
    order: str
    totals: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    recent: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    days: int = 7


@dataclass(frozen=True)
class VersionColumns:
    """Columns of the version that held at each row's time, from a table that keeps several for a key.

    ``table`` has the same ``key`` column, and ``since`` tells when a version began.
    ``values`` maps new names to its columns; of versions that began together the
    one with the greatest values holds, compared in this order, nulls lowest.
    """

    table: str
    key: str
    order: str
    since: str
    values: Mapping[str, str]


@dataclass(frozen=True)
class TableSpec:
    """One table entry: source table, select list, header, date expression and columns to add for the list."""

    spec_id: int
    position: int
    table_name: str
    columns_query: str
    header: tuple[str, ...] = field(default_factory=tuple)
    date_column: str | None = None
    running: RunningColumns | None = None
    versions: VersionColumns | None = None


@dataclass(frozen=True)
class JobSpec:
    """A source with its ordered table entries."""

    source: SourceSpec
    tables: tuple[TableSpec, ...]

    def entry(self, table_name: str) -> TableSpec:
        """The entry whose table name equals ``table_name`` exactly."""
        found = [t for t in self.tables if t.table_name == table_name]
        if not found:
            raise SpecError(f"spec {self.source.spec_id} has no entry for table {table_name!r}", [UNKNOWN_TABLE])
        if len(found) > 1:
            raise SpecError(f"spec {self.source.spec_id} lists table {table_name!r} twice", [DUPLICATE_ENTRY])
        return found[0]


def _source_from_row(r) -> SourceSpec:
    d = r.asDict()
    return SourceSpec(**{k: d.get(k) for k in SourceSpec.__dataclass_fields__})


def _table_from_row(r) -> TableSpec:
    return TableSpec(
        spec_id=r["spec_id"],
        position=r["position"],
        table_name=r["table_name"],
        columns_query=r["columns_query"],
        header=tuple(r["header"] or ()),
        date_column=r["date_column"],
    )


def load_job_spec(source_specs: DataFrame, table_specs: DataFrame, spec_id: int) -> JobSpec:
    """Read one specification from its two configuration tables.

    The rows of one specification are a few dozen at most, so they are
    brought to the driver; copies of an entry collapse into one.
    """
    rows = source_specs.where(F.col("spec_id") == F.lit(spec_id)).collect()
    if not rows:
        raise SpecError(f"unknown spec {spec_id}")
    source = _source_from_row(rows[0])
    entries = (
        table_specs.where(F.col("spec_id") == F.lit(spec_id))
        .dropDuplicates(["spec_id", "position"])
        .orderBy("position")
        .collect()
    )
    return JobSpec(source, tuple(_table_from_row(r) for r in entries))


def load_job_specs(source_specs: DataFrame, table_specs: DataFrame) -> list[JobSpec]:
    """Every specification that has a table entry, by id.

    Specifications are configuration, a few entries each, so they are brought
    to the driver; copies of an entry collapse into one.  Entries whose source
    is unknown belong to none.
    """
    entries: dict[int, list[TableSpec]] = {}
    for r in table_specs.dropDuplicates(["spec_id", "position"]).orderBy("spec_id", "position").collect():
        entries.setdefault(r["spec_id"], []).append(_table_from_row(r))
    sources = {r["spec_id"]: _source_from_row(r) for r in source_specs.collect()}
    return [JobSpec(sources[i], tuple(found)) for i, found in entries.items() if i in sources]


def check_source(source: SourceSpec) -> None:
    """Raise before any job starts when a source-level setting is invalid."""
    problems = source.problems()
    if problems:
        raise SpecError(f"spec {source.spec_id} is invalid: {', '.join(problems)}", problems)
    if source.extract_date is not None:
        log.warning(
            "spec %s sets extract_date=%r; it has no effect, the cut-off is always the day before the run",
            source.spec_id,
            source.extract_date,
        )


def job_from_mapping(spec: Mapping, spec_id: int = 0) -> JobSpec:
    """A specification given as one nested mapping, such as a parsed configuration file.

    Keys: ``environment``; ``source`` with ``name``, ``project``, ``dataset``,
    ``extract_type``, ``date_type`` and ``extract_date``; ``output`` with
    ``format``, ``separator``, ``engine``, ``datadir``, ``bucket`` and
    ``destination``; ``tables``, a list of entries with ``name``,
    ``columns_query``, ``header``, ``date_column``, and ``running`` and ``versions``,
    the settings of :class:`RunningColumns` and :class:`VersionColumns`.
    """
    unknown = set(spec) - {"environment", "source", "output", "tables"}
    if unknown or not {"source", "tables"} <= set(spec):
        raise SpecError(f"a specification has source, output, environment and tables; unknown keys: {sorted(unknown)}")
    given = dict(spec["source"]) | dict(spec.get("output") or {})
    names = {"name": "source_name", "format": "output_format"}
    settings = {names.get(k, k): v for k, v in given.items()}
    if "environment" in spec:
        settings["environment"] = spec["environment"]
    strange = set(settings) - set(SourceSpec.__dataclass_fields__)
    if strange:
        raise SpecError(f"unknown settings: {sorted(strange)}")
    tables = tuple(
        TableSpec(
            spec_id, i, t["name"], t["columns_query"], tuple(t.get("header") or ()), t.get("date_column"),
            RunningColumns(**t["running"]) if t.get("running") else None,
            VersionColumns(**t["versions"]) if t.get("versions") else None,
        )
        for i, t in enumerate(spec["tables"], 1)
    )
    return JobSpec(SourceSpec(spec_id=spec_id, **settings), tables)


def duplicate_names(tables: Iterable[TableSpec]) -> set[str]:
    seen: dict[str, int] = {}
    for t in tables:
        seen[t.table_name] = seen.get(t.table_name, 0) + 1
    return {k for k, v in seen.items() if v > 1}
