"""Tables that change in one step, while others read them.

A table's folder holds data folders, which never change once written, and
numbered version files.  A version file is small and names the data folders that
count.  A change writes new data folders first and then one new version file; the
version with the highest number is the table.  So a reader, who only lists and
reads, sees the table before or after a change, and a writer that dies at any
step leaves the table as it was.  Data folders that no longer count stay, for
readers of earlier versions; :func:`unused` lists them, for whoever cleans up.

One writer at a time is assumed; a second one is refused when it commits.
"""

from __future__ import annotations

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from quarry.sinks import fs

VERSIONS = "_versions"
DATA = "data"
# Version files written at the same time.
METADATA_THREADS = 16
_VERSION_FILE = re.compile(r"(\d{12})\.json")


class ConcurrentChange(RuntimeError):
    """Another writer has changed the table since this change was begun."""


@dataclass(frozen=True)
class Version:
    """One state of a table: its number and what its version file says."""

    number: int
    content: dict


def _file(table: str, number: int) -> str:
    return f"{table}/{VERSIONS}/{number:012d}.json"


def numbers(spark: SparkSession, table: str) -> list[int]:
    """The numbers of all versions, in order."""
    found = (_VERSION_FILE.fullmatch(n) for n in fs.list_names(spark, f"{table}/{VERSIONS}"))
    return sorted(int(m[1]) for m in found if m)


def read(spark: SparkSession, table: str, number: int) -> Version:
    return Version(number, json.loads(fs.read_small_text(spark, _file(table, number))))


def current(spark: SparkSession, table: str) -> Version | None:
    """The table as it is now; null before the first change."""
    found = numbers(spark, table)
    return read(spark, table, found[-1]) if found else None


def new_data(table: str) -> str:
    """A data folder that no write has used."""
    return f"{DATA}/{uuid.uuid4().hex}"


def commit(spark: SparkSession, table: str, content: dict, after: Version | None) -> Version:
    """Make ``content`` the table, if ``after`` still is; the data that it names must be complete."""
    return commit_all(spark, table, [content], after)


def commit_all(spark: SparkSession, table: str, contents: list[dict], after: Version | None) -> Version:
    """Add states that follow one another, whose data is complete; the last one becomes the table.

    The others are written side by side and come first.  A reader in between
    sees one of them, and never an earlier one afterwards.
    """
    first = after.number + 1 if after else 1
    if not after:
        fs.mkdirs(spark, f"{table}/{VERSIONS}")

    def write(i: int) -> None:
        try:
            fs.write_small_text(spark, _file(table, first + i), json.dumps(contents[i]), replace=False)
        except Py4JJavaError as e:
            if "FileAlreadyExists" in str(e.java_exception):
                raise ConcurrentChange(f"{table} has a version {first + i} already") from e
            raise

    last = len(contents) - 1
    if last:
        with ThreadPoolExecutor(max_workers=METADATA_THREADS) as pool:
            list(pool.map(write, range(last)))
    write(last)
    return Version(first + last, contents[last])


def unused(spark: SparkSession, table: str, counts: set[str]) -> list[str]:
    """Data folders besides those that ``counts`` names."""
    return [f"{table}/{DATA}/{n}" for n in fs.list_names(spark, f"{table}/{DATA}") if f"{DATA}/{n}" not in counts]
