"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from orderloom.sources.files import get_filesystem_and_path, join_path

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir``; it goes when the application ends."""
    folder = join_path(_get_scratch_root(spark), f"orderloom-{uuid.uuid4().hex}")
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to shared storage and read it back using ``spark`` or its own session.

    This truncates the lineage and freezes nondeterministic values. Parquet is used so that
    downstream steps can prune columns and plan joins from the actual data size.
    """
    spark = spark or frame.sparkSession
    folder = create_scratch_folder(spark)
    _scoped_scratch_folders.get([]).append(folder)
    path = join_path(folder, "rows")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_in_order(frame: DataFrame) -> DataFrame:
    """Materialize ``frame``, preserving row order and allowing arbitrary column names."""
    temp_names = [f"c{i}" for i in range(len(frame.columns))]
    materialized_df = materialize(
        frame.toDF(*temp_names).withColumn("place", monotonically_increasing_id())
    )
    return materialized_df.orderBy("place").select(*temp_names).toDF(*frame.columns)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that ``materialize`` created within the block."""
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            fs, hadoop_path = get_filesystem_and_path(spark, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def stores_only_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result and delete its intermediate data."""

    @wraps(job)
    def wrapper(frame: DataFrame, *args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope(frame.sparkSession):
            return caller_context.run(materialize, job(frame, *args, **kwargs))

    return wrapper
