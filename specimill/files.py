"""Helpers for directories and small control files on any file system Spark can access."""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections.abc import Callable
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_LOG = logging.getLogger(__name__)


def unique_child_path(directory: str, prefix: str) -> str:
    """Return a unique path under ``directory``."""
    return posixpath.join(directory, f"{prefix}-{uuid.uuid4().hex[:16]}")


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every machine."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create the directory if it is missing, so it can be read while still empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or the total size of a directory's contents."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_input_files_if_few(df: DataFrame, limit: int) -> list[str]:
    """Return the input files of ``df``, or an empty list if there are ``limit`` or more."""
    paths = df._jdf.inputFiles()
    return [unquote(path) for path in paths] if len(paths) < limit else []


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def read_config[Config](
    spark: SparkSession, path: str, config_class: type[Config]
) -> Config:
    """Load a JSON config file into a dataclass. Unknown or missing settings are an error."""
    settings = read_json(spark, path)
    try:
        return config_class(**settings)
    except TypeError as error:
        raise ValueError(f"{path} is not a valid configuration: {error}") from error


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file atomically. Fails if it already exists."""
    write_bytes(spark, path, json.dumps(value, indent=2).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. Fails if it already exists."""

    def write(temp_path: str) -> None:
        fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    write_atomically(spark, path, write)


def write_atomically(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` on a hidden temporary sibling of ``path``, then rename it to ``path``."""
    temp_path = unique_child_path(posixpath.dirname(path), "_pending")
    write_fn(temp_path)
    fs, target = resolve_hadoop_path(spark, path)
    if fs.exists(target) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], target
    ):
        raise FileExistsError(f"{path} was written by another job in the meantime")


def batch_output_path(directory: str, batch_id: int) -> str:
    """Return the path that ``write_batch_once`` writes a batch to."""
    return f"{directory}/batch-{batch_id:010d}"


def write_batch_once(
    spark: SparkSession, directory: str, batch_id: int, write_fn: Callable[[str], None]
) -> None:
    """Write a streaming micro-batch to ``directory`` exactly once, even if it is replayed."""
    path = batch_output_path(directory, batch_id)
    if not exists(spark, path):
        write_atomically(spark, path, write_fn)


class StateFile:
    """A small JSON state record, updated by writing sequentially numbered versions.

    Uses optimistic concurrency: if two jobs load the same version, only the first save succeeds.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self._spark, self._folder = spark, directory
        self.version = self._last_version()
        self._entries = (
            read_json(spark, self._path(self.version)) if self.version else {}
        )

    def __getitem__(self, name: str) -> Any:
        return self._entries[name]

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def save(self, **changes: Any) -> None:
        """Write the next version, with ``changes`` merged into the current entries."""
        entries = {**self._entries, **changes}
        write_json(self._spark, self._path(self.version + 1), entries)
        self.version, self._entries = self.version + 1, entries
        _LOG.info("Saved %s with new %s", self._path(self.version), ", ".join(changes))

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def _last_version(self) -> int:
        """Find the latest version by galloping search; contiguous versions need no listing."""
        latest, step = 0, 1
        while step:
            if exists(self._spark, self._path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest
