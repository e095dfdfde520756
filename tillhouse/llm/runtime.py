"""Cluster utilities for distributing this library, materializing intermediate results and accessing shared files."""

import io
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import materialize, new_scratch_path
from tillhouse.sources.files import write_bytes

_CODE_ARCHIVE = "tillhouse-tasks.zip"
_LOW_DISK_USAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on Python workers. No-op if it was already shipped as an archive via ``--py-files``."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(_CODE_ARCHIVE) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}/{_CODE_ARCHIVE}"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they survive executor loss.

    Eager cleanup of the upstream shuffle files is enabled, so a multi-step job needs only as much disk space as
    its largest step.
    """
    with configured(rows.sparkSession, _LOW_DISK_USAGE_SETTINGS):
        return materialize(rows, label)


def materialize_for_join(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the smaller side of a join with :func:`store`, for use when that side grows with the corpus.

    The hint selects a shuffle hash join at any size. This avoids sorting the wide side and prevents a broadcast
    based on a misleading compressed file size.
    """
    return store(rows, label).hint("shuffle_hash")


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow filesystem and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_file(path: str) -> pa.NativeFile:
    """Open a shared file for random access from a task."""
    filesystem, resolved_path = _resolve_path(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def publish_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a shared file from a task via a temp file and rename, so a failed task leaves no partial file at ``path``."""
    filesystem, resolved_path = _resolve_path(path)
    parent_dir = resolved_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, resolved_path)
