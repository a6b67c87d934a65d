"""Small-file I/O and directory listings using the session's Hadoop file systems."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession

# Name prefixes that identify the output of a complete or partial Spark write.
SPARK_OUTPUT_MARKERS = ("_SUCCESS", "_temporary", "part-")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` unless the path is missing, an empty directory, or a Spark output directory.

    Overwriting a table deletes everything at its path, so this guards against data loss from a mistyped path.
    """
    names = list_names(spark, path)
    if names and not (
        is_folder(spark, path)
        and any(name.startswith(SPARK_OUTPUT_MARKERS) for name in names)
    ):
        raise FileExistsError(
            f"{path} holds something other than a saved table; name another place for the output"
        )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_data_file_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Return the size in bytes of each data file in a directory, excluding hidden files that Spark ignores."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    sizes = (
        (entry.getPath().getName(), entry.getLen())
        for entry in fs.listStatus(hadoop_path)
    )
    return {
        name: size for name, size in sorted(sizes) if not name.startswith(("_", "."))
    }


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    write_text(spark, path, "".join(f"{line}\n" for line in lines))


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    write_text(spark, path, json.dumps(document, indent=indent) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
