"""File-system steps on the driver: listing, renaming, publishing.

These touch metadata only (names, sizes, renames) through the Hadoop
``FileSystem`` of the session, so they work on any storage Spark writes to.
Table rows never pass through here.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession


# Each lookup of a JVM class or object costs a round trip to the JVM, so the
# Path class, the Hadoop configuration and one FileSystem per storage root
# are looked up once per Spark context.
_handles: dict[int, dict] = {}


def _session_handles(spark: SparkSession) -> dict:
    key = id(spark.sparkContext._jsc)
    h = _handles.get(key)
    if h is None:
        h = {"Path": spark._jvm.org.apache.hadoop.fs.Path, "conf": spark._jsc.hadoopConfiguration(), "fs": {}, "moves": {}}
        _handles.clear()
        _handles[key] = h
    return h


def _root_of(p: str) -> str:
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.-]*:)(//[^/]*)?", p)
    return (m.group(1) + (m.group(2) or "")) if m else ""


def _path(spark: SparkSession, p: str):
    return _session_handles(spark)["Path"](p)


def _fs(spark: SparkSession, p: str):
    h = _session_handles(spark)
    root = _root_of(p)
    fsys = h["fs"].get(root)
    if fsys is None:
        fsys = _path(spark, p).getFileSystem(h["conf"])
        h["fs"][root] = fsys
    return fsys


def exists(spark: SparkSession, p: str) -> bool:
    return _fs(spark, p).exists(_path(spark, p))


def mkdirs(spark: SparkSession, p: str) -> None:
    _fs(spark, p).mkdirs(_path(spark, p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    if not _fs(spark, src).rename(_path(spark, src), _path(spark, dst)):
        raise OSError(f"could not rename {src} to {dst}")


def move_file(spark: SparkSession, src: str, dst: str, *, replace: bool = True) -> None:
    """Move a file into place in one step; readers see the earlier ``dst`` or the new one.

    Without ``replace`` an existing ``dst`` stays and the move fails.
    """
    h = _session_handles(spark)
    root = _root_of(dst)
    if root not in h["moves"]:
        kinds = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = []
        for kind in (kinds.NONE, kinds.OVERWRITE):
            options.append(spark.sparkContext._gateway.new_array(kinds, 1))
            options[-1][0] = kind
        uri = _fs(spark, dst).makeQualified(_path(spark, dst)).toUri()
        h["moves"][root] = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(uri, h["conf"]), *options
    context, keep, overwrite = h["moves"][root]
    context.rename(_path(spark, src), _path(spark, dst), overwrite if replace else keep)


def delete(spark: SparkSession, p: str) -> None:
    _fs(spark, p).delete(_path(spark, p), True)


@dataclass(frozen=True)
class FileEntry:
    path: str
    size: int


def list_files(spark: SparkSession, root: str) -> list[FileEntry]:
    """Every file under ``root``, recursively, hidden and empty ones included."""
    fs = _fs(spark, root)
    it = fs.listFiles(_path(spark, root), True)
    out = []
    while it.hasNext():
        st = it.next()
        out.append(FileEntry(st.getPath().toString(), int(st.getLen())))
    return out


def list_names(spark: SparkSession, root: str) -> list[str]:
    fs = _fs(spark, root)
    p = _path(spark, root)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def _hidden(name: str) -> str:
    # Spark reads a folder that starts with "_" after all if its name holds "=".
    return quote(name, safe=" ")


def staging_path(parent: str, name: str) -> str:
    """A fresh hidden folder next to the final output, unique to this write."""
    return f"{parent}/_staging-{_hidden(name)}-{uuid.uuid4().hex[:12]}"


_ASIDE = "_replaced-"


def restore(spark: SparkSession, parent: str) -> None:
    """Put back outputs under ``parent`` whose replacement was cut off halfway."""
    for name in list_names(spark, parent):
        if name.startswith(_ASIDE):
            final = f"{parent}/{unquote(name[len(_ASIDE):])}"
            if not exists(spark, final):
                rename(spark, f"{parent}/{name}", final)


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Move a finished output into place, replacing an earlier output of that name.

    The earlier output is moved aside, not deleted, until the new one is in
    place.  If the move fails it returns at once; if the program dies in
    between, :func:`restore` or the next write brings it back.
    """
    parent, name = final.rstrip("/").rsplit("/", 1)
    aside = f"{parent}/{_ASIDE}{_hidden(name)}"
    if exists(spark, aside):
        if exists(spark, final):
            delete(spark, aside)
        else:
            rename(spark, aside, final)
    replaced = exists(spark, final)
    if replaced:
        rename(spark, final, aside)
    try:
        rename(spark, staged, final)
    except Exception:
        if replaced:
            rename(spark, aside, final)
        raise
    if replaced:
        delete(spark, aside)


def publish_single_part(spark: SparkSession, staged_dir: str, final_file: str) -> None:
    """Publish the one data file a ``coalesce(1)`` write left in ``staged_dir``."""
    parts = [n for n in list_names(spark, staged_dir) if not n.startswith(("_", "."))]
    if len(parts) != 1:
        raise OSError(f"expected one part in {staged_dir}, found {parts}")
    move_file(spark, f"{staged_dir}/{parts[0]}", final_file)
    delete(spark, staged_dir)


def write_small_text(spark: SparkSession, path: str, text: str, *, replace: bool = True) -> None:
    """Write a small metadata file (a manifest line, a summary) atomically.

    The text goes to a hidden temporary name first and is renamed into place,
    so readers never see a half-written file.
    """
    parent, name = path.rsplit("/", 1)
    tmp = f"{parent}/.{name}.{uuid.uuid4().hex[:12]}.tmp"
    fsys = _fs(spark, tmp)
    out = fsys.create(_path(spark, tmp), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    move_file(spark, tmp, path, replace=replace)


def read_small_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file written by :func:`write_small_text`."""
    stream = _fs(spark, path).open(_path(spark, path))
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


# Hadoop names for S3 that pyarrow knows as plain s3://.
_ARROW_SCHEMES = {"s3a://": "s3://", "s3n://": "s3://"}


def arrow_filesystem(p: str):
    """``(filesystem, path)`` for pyarrow, for code that runs inside tasks (no JVM there).

    Accepts local paths, ``file:`` URIs and the URIs pyarrow resolves
    (``s3://``, ``gs://``, ``hdfs://``); Hadoop's ``s3a://`` and ``s3n://``
    are read as ``s3://``.
    """
    from pyarrow import fs as pafs

    if p.startswith("file:"):
        p = p[len("file:"):]
        while p.startswith("//"):
            p = p[1:]
    for hadoop, arrow in _ARROW_SCHEMES.items():
        if p.startswith(hadoop):
            p = arrow + p[len(hadoop):]
    if "://" in p:
        return pafs.FileSystem.from_uri(p)
    return pafs.LocalFileSystem(), p
