"""File system operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so paths may be local, on HDFS or in an object store.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull

# Up to this many buckets, each task writes its own file per bucket, avoiding a full shuffle.
# With more buckets, that would produce too many small files.
MAX_FILES_PER_TASK = 64


class MissingInputError(Exception):
    """Raised when a required table, column or upstream job output is missing."""


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same on any node."""
    fs, hadoop_path = get_filesystem_and_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


class FileSummary(NamedTuple):
    """Total file size and a fingerprint that changes when a file is added, removed or rewritten."""

    n_bytes: int = 0
    fingerprint: str | None = None


def summarize_files(spark: SparkSession, paths: Sequence[str]) -> FileSummary:
    """Return the total size and fingerprint of files at or under ``paths``, using only metadata."""
    if not paths:
        return FileSummary()
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    fingerprint = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    return FileSummary(*files_df.agg(zeroifnull(F.sum("length")), fingerprint).first())


def summarize_input_files(df: DataFrame) -> FileSummary:
    """Return the total size and fingerprint of a DataFrame's input files."""
    return summarize_files(df.sparkSession, [unquote(uri) for uri in df.inputFiles()])


def create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Create an overwrite-mode writer that emits ``_SUCCESS`` regardless of cluster settings."""
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    return df.write.mode("overwrite").option(success_marker_option, "true")


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec or Zstandard, which unlike Snappy compresses random string IDs."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def iter_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily iterate over the entry names in ``folder``, if it exists, in descending order."""
    fs, pattern = get_filesystem_and_path(spark, join_path(folder, "*"))
    return (entry.getPath().getName() for entry in reversed(fs.globStatus(pattern)))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    write_bytes(spark, path, text.encode("utf-8"))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
