"""File-system helpers for jobs that finish their output by renaming files (single-file CSV,
one file per project). They work on any Hadoop-compatible file system through the session's
Hadoop configuration, and only ever delete folders the calling job created in the same run."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Most bytes of a file that one task copies or reads when it needn't take the whole file.
PIECE_BYTES = 128 * 1024 * 1024


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def staging_path(path: str) -> str:
    """A fresh sibling path for staging output that will be renamed into ``path``."""
    return f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"


def list_files(spark: SparkSession, folder: str, prefix: str = "part-") -> list[str]:
    fs, p = _fs(spark, folder)
    return sorted(
        st.getPath().toString()
        for st in fs.listStatus(p)
        if st.isFile() and st.getPath().getName().startswith(prefix)
    )


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    return sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory())


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies on a file system that is mounted as a folder, so that tasks can write at any
    place of a file there."""
    fs, _ = _fs(spark, path)
    return fs.getUri().getScheme() == "file"


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file that ``path`` (a file, a folder or a glob) names; 0 for none."""
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0


def join_files(spark: SparkSession, joins: dict[str, list[str]], piece_bytes: int = PIECE_BYTES) -> None:
    """Join text files on a mounted file system: per new target, its sources in order.

    Each source starts with the same header line, which the target gets once. Tasks copy at most
    ``piece_bytes`` each, straight to their place in the target, so no task handles a whole large file.
    """

    def copy(piece: tuple[str, int, str, int, int]) -> None:
        source, start, target, place, length = piece
        with open(source, "rb") as src, open(target, "r+b") as dst:
            src.seek(start)
            dst.seek(place)
            while length:
                data = src.read(min(length, 1024 * 1024))
                if not data:
                    raise OSError(f"{source} ended early")
                dst.write(data)
                length -= len(data)

    local = lambda path: _fs(spark, path)[1].toUri().getPath()
    pieces = []
    for target, sources in joins.items():
        target, place = local(target), 0
        for number, source in enumerate(map(local, sources)):
            size, start = os.path.getsize(source), 0
            if number:
                with open(source, "rb") as lines:
                    start = len(lines.readline())
            for at in range(start, size, piece_bytes):
                length = min(piece_bytes, size - at)
                pieces.append((source, at, target, place, length))
                place += length
        with open(target, "xb") as new:
            new.truncate(place)
    if pieces:
        spark.sparkContext.parallelize(pieces, len(pieces)).foreach(copy)


def replace_with(spark: SparkSession, source_file: str, dest_file: str) -> None:
    """Move ``source_file`` to ``dest_file``, replacing a file already there."""
    fs, dest = _fs(spark, dest_file)
    _, src = _fs(spark, source_file)
    if fs.exists(dest):
        if fs.getFileStatus(dest).isDirectory():
            raise FileExistsError(f"{dest_file} is a folder, not a file")
        fs.delete(dest, False)
    parent = dest.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dest):
        raise OSError(f"could not move {source_file} to {dest_file}")


def move_folder(spark: SparkSession, source: str, dest: str) -> None:
    """Rename the folder ``source`` to ``dest``, which must not exist."""
    fs, target = _fs(spark, dest)
    if fs.exists(target):
        raise FileExistsError(f"{dest} already exists")
    if not fs.rename(_fs(spark, source)[1], target):
        raise OSError(f"could not move {source} to {dest}")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder that the calling job created in this run."""
    fs, p = _fs(spark, folder)
    if fs.exists(p):
        fs.delete(p, True)
