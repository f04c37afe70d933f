"""Executor-side utilities: distributing this library and accessing files in shared storage."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from orderloom.session import SHUFFLE_PARTITIONS
from orderloom.sources.files import (
    get_filesystem_and_path,
    join_path,
    qualify_path,
    write_bytes,
)
from orderloom.sources.scratch import create_scratch_folder

_PACKAGE_ROOT = Path(__file__).parents[1]
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_to: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors and limit the Arrow batch size.

    Spark's default is 64 MB per batch, and several copies of each batch are held off-heap. A batch
    size already configured on the session is left unchanged.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2**22)
    sc = spark.sparkContext
    if sc in _shipped_to or not _PACKAGE_ROOT.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(_PACKAGE_ROOT.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_ROOT.parent).as_posix(), module.read_bytes()
            )
    path = join_path(
        create_scratch_folder(spark), f"{_PACKAGE_ROOT.name}-{uuid.uuid4().hex}.zip"
    )
    write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(qualify_path(spark, path))
    _shipped_to.add(sc)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Use it for shuffles that should not be coalesced because their cost does not scale with size.
    """
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def create_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create an output directory and return its qualified path. Raise if it is not empty."""
    fs, hadoop_path = get_filesystem_and_path(spark, str(output_dir))
    fs.mkdirs(hadoop_path)
    if fs.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(f"{output_dir} is not empty")
    return qualify_path(spark, output_dir)


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(quote(path, safe=":/@"))


@contextmanager
def whole_file(path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file that is renamed to ``path`` on success.

    A failed task leaves only a hidden file, which readers skip, and its retry writes the final file.
    """
    fs, target_path = resolve_filesystem(path)
    parent_dir, _, filename = target_path.rpartition("/")
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, target_path)
