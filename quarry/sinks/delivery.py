"""Delivering a finished run: compaction, compressed copies and archive volumes.

* :func:`compact` rewrites an output's many shards as a requested number of
  files.
* :func:`deliver_compressed` writes gzip-compressed copies of a run's outputs
  and its summary under ``outbound/<run folder>/``; ``raw/`` is left as is.
* :func:`archive_run` packs every file of a run folder into numbered
  ``.tar.gz`` volumes.  The file listing is split into volumes of bounded
  size on the driver (names and sizes only); each volume is then written by
  its own task, streaming member files from storage, into a staging folder.
  Once all are closed they replace the run's earlier volumes as one set.
  Tasks return the member index.

Both deliveries first hold the run against the records made when its outputs
were written, and refuse it if a file is missing or a count was changed.
"""

from __future__ import annotations

import os
import re
import tarfile
import uuid
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.session import new_work_dir
from quarry.sinks import files, fs, manifest

# Volumes are cut at about this many bytes of member data.
DEFAULT_VOLUME_BYTES = 256 * 1024 * 1024

INDEX_SCHEMA = StructType(
    [
        StructField("volume", StringType(), False),
        StructField("member", StringType(), False),
        StructField("size", LongType(), False),
    ]
)


def compact(spark: SparkSession, src: str, dst: str, n_files: int = 1) -> files.WriteResult:
    """Rewrite the Parquet output at ``src`` as ``n_files`` files at ``dst``.

    Rows are spread round-robin over several files, so each gets its share.  A
    single file is written by one task: the shards are first packed side by side
    into a few files, which it reads as compressed columns, not as shuffled rows.
    """
    df = spark.read.parquet(src)
    if n_files > 1:
        return files.write_parquet(spark, df.repartition(n_files), dst)
    packed = new_work_dir(spark, "packed")
    df.write.option("compression", "zstd").parquet(packed)
    done = files.write_parquet(spark, spark.read.schema(df.schema).parquet(packed).coalesce(1), dst)
    fs.delete(spark, packed)
    return done


def deliver_compressed(
    spark: SparkSession, datadir: str, folder_name: str, outputs: list[tuple[str, str, str]], summary_name: str
) -> str:
    """Gzip copies of a run's outputs and summary under ``outbound/<folder>/``.

    ``outputs`` lists ``(name, format, separator)``; text stays text
    (``.txt.gz`` parts, same dialect), Parquet stays Parquet with gzip.
    """
    raw = f"{datadir}/raw/{folder_name}"
    if not fs.exists(spark, raw):
        raise FileNotFoundError(raw)
    manifest.assert_intact(spark, raw)
    out = f"{datadir}/outbound/{folder_name}"
    fs.mkdirs(spark, out)
    for name, fmt, sep in outputs:
        if fmt == "txt":
            df = files.read_text(spark, f"{raw}/{name}.txt", sep=sep)
            files.write_text(spark, df, f"{out}/{name}.txt", sep=sep, bom=True, compression="gzip")
        else:
            df = spark.read.parquet(f"{raw}/{name}.parquet")
            files.write_parquet(spark, df, f"{out}/{name}.parquet", compression="gzip")
    summary = spark.read.option("lineSep", "\n").text(f"{raw}/{summary_name}")
    staged = fs.staging_path(out, summary_name)
    summary.coalesce(1).write.mode("errorifexists").option("lineSep", "\n").option("compression", "gzip").text(staged)
    fs.publish_single_part(spark, staged, f"{out}/{summary_name}.gz")
    return out


@dataclass(frozen=True)
class Archive:
    volumes: tuple[str, ...]
    index: DataFrame


def plan_volumes(entries: list[fs.FileEntry], target_bytes: int) -> list[list[fs.FileEntry]]:
    """Cut a sorted file list into consecutive volumes of about ``target_bytes``."""
    volumes, cur, size = [], [], 0
    for e in sorted(entries, key=lambda e: e.path):
        if cur and size + e.size > target_bytes:
            volumes.append(cur)
            cur, size = [], 0
        cur.append(e)
        size += e.size
    if cur or not volumes:
        volumes.append(cur)
    return volumes


def _strip_scheme(p: str) -> str:
    return p[len("file:"):] if p.startswith("file:") else p


def _write_volume(target: str, members: list[tuple[str, str, int]]) -> None:
    """Task body for one volume: stream its members into a file of this attempt, then rename it."""
    filesystem, path = fs.arrow_filesystem(target)
    tmp = f"{os.path.dirname(path)}/.{os.path.basename(path)}.{uuid.uuid4().hex[:8]}.tmp"
    with filesystem.open_output_stream(tmp, compression=None) as raw_out:
        with tarfile.open(fileobj=raw_out, mode="w:gz") as tar:
            for source, member, size in members:
                src_fs, src_path = fs.arrow_filesystem(source)
                info = tarfile.TarInfo(member)
                info.size = size
                with src_fs.open_input_stream(src_path, compression=None) as fin:
                    tar.addfile(info, fin)
    filesystem.move(tmp, path)


def archive_run(
    spark: SparkSession, datadir: str, folder_name: str, *, volume_bytes: int = DEFAULT_VOLUME_BYTES
) -> Archive:
    """Pack a finished run with :func:`archive_folder`, if all of its outputs are as they were written."""
    raw = f"{datadir}/raw/{folder_name}"
    if not fs.exists(spark, raw):
        raise FileNotFoundError(raw)
    manifest.assert_intact(spark, raw)
    return archive_folder(spark, datadir, folder_name, volume_bytes=volume_bytes)


def archive_folder(
    spark: SparkSession, datadir: str, folder_name: str, *, volume_bytes: int = DEFAULT_VOLUME_BYTES
) -> Archive:
    """Pack ``raw/<folder>`` into ``outbound/<folder>-NNNNN-of-MMMMM.tar.gz`` volumes.

    Every file of the folder is a member of exactly one volume, empty files
    and markers included, under a path starting with ``<folder>/``.  The
    member index is also written as ``outbound/<folder>.index`` (Parquet).
    """
    raw = f"{datadir}/raw/{folder_name}"
    if not fs.exists(spark, raw):
        raise FileNotFoundError(raw)
    out = f"{datadir}/outbound"
    fs.mkdirs(spark, out)
    volumes = []
    for vol in plan_volumes(fs.list_files(spark, raw), volume_bytes):
        paths = [_strip_scheme(e.path) for e in vol]
        volumes.append([(p, f"{folder_name}/{p.split(f'/raw/{folder_name}/', 1)[1]}", e.size) for p, e in zip(paths, vol)])
    if not any(volumes):
        raise FileNotFoundError(f"{raw} holds no files")
    n = len(volumes)
    names = [f"{folder_name}-{i:05d}-of-{n:05d}.tar.gz" for i in range(n)]
    staged = fs.staging_path(out, folder_name)
    fs.mkdirs(spark, staged)
    plan = spark.sparkContext.broadcast(volumes)  # file names and sizes of one run

    def write(batches):
        for batch in batches:
            for i in batch["id"]:
                _write_volume(_strip_scheme(f"{staged}/{names[i]}"), plan.value[i])
                found = pd.DataFrame(plan.value[i], columns=["path", "member", "size"])
                yield found.assign(volume=names[i])[["volume", "member", "size"]]

    # One partition, and so one task, for each volume.
    index = spark.range(0, n, 1, n).mapInPandas(write, INDEX_SCHEMA)
    index_path = f"{out}/{folder_name}.index"
    files.write_parquet(spark, index, index_path)
    # All volumes are complete: the earlier set leaves, the new one takes its place.
    earlier = re.compile(re.escape(folder_name) + r"-\d{5}-of-\d{5}\.tar\.gz")
    replaced = f"{staged}/replaced"
    fs.mkdirs(spark, replaced)
    for name in fs.list_names(spark, out):
        if earlier.fullmatch(name):
            fs.rename(spark, f"{out}/{name}", f"{replaced}/{name}")
    for name in names:
        fs.rename(spark, f"{staged}/{name}", f"{out}/{name}")
    fs.delete(spark, staged)
    return Archive(tuple(f"{out}/{name}" for name in names), spark.read.parquet(index_path))


def _extract_volumes(batches):
    """Task body: stream each volume and write its members under ``dest``."""
    resolve = fs.arrow_filesystem
    for pdf in batches:
        for vol, dest in zip(pdf["volume"], pdf["dest"]):
            src_fs, src_path = resolve(vol)
            dst_fs, dst_root = resolve(dest)
            n = 0
            with src_fs.open_input_stream(src_path, compression=None) as fin, tarfile.open(fileobj=fin, mode="r|gz") as tar:
                for m in tar:
                    if not m.isfile() or m.name.startswith("/") or ".." in m.name.split("/"):
                        continue
                    target = f"{dst_root}/{m.name}"
                    dst_fs.create_dir(os.path.dirname(target), recursive=True)
                    with tar.extractfile(m) as fsrc, dst_fs.open_output_stream(target, compression=None) as fdst:
                        while chunk := fsrc.read(1 << 20):
                            fdst.write(chunk)
                    n += 1
            yield pd.DataFrame({"volume": [vol], "members": [n]})


def unpack_volumes(spark: SparkSession, volumes: list[str], dest: str) -> int:
    """Unpack archive volumes into the folder ``dest``, one task per volume."""
    rows = [(_strip_scheme(v), _strip_scheme(dest)) for v in volumes]
    df = spark.createDataFrame(rows, "volume string, dest string").repartition(max(1, len(rows)))
    res = df.mapInPandas(_extract_volumes, "volume string, members long")
    return int(res.agg(F.sum("members")).collect()[0][0] or 0)
