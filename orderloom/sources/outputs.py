"""Read and write the output datasets shared between batch jobs."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.session import run_concurrently
from orderloom.sources import csv_files, layouts
from orderloom.sources.files import (
    MissingInputError,
    is_complete,
    join_path,
    get_parquet_codec,
    create_overwrite_writer,
)
from orderloom.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class Outputs:
    """Named datasets in one directory: CSV if the name ends in ``.csv``, otherwise Parquet."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> "Outputs":
        """Create an instance rooted at ``folder``, defaulting to a new scratch directory."""
        return cls(spark, folder or create_scratch_folder(spark))

    def path(self, name: str) -> str:
        return join_path(self.folder, name)

    def write(
        self, name: str, df: DataFrame, layout: layouts.Layout | None = None
    ) -> DataFrame:
        """Write ``df``, overwriting any existing or partial output, and read it back."""
        if layout:
            layouts.write_parquet(df, self.path(name), layout)
            return self.read(name)
        if name.endswith(".csv"):
            csv_files.write_csv(df, self.path(name))
        else:
            create_overwrite_writer(df).parquet(
                self.path(name), compression=get_parquet_codec(self.spark)
            )
        return self.read(name, df.schema)

    def write_all(self, datasets: Mapping[str, DataFrame]) -> None:
        """Write independent datasets concurrently."""
        run_concurrently(
            self.spark, [partial(self.write, *item) for item in datasets.items()]
        )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a dataset. Without a schema, CSV columns are read as strings."""
        path = self.path(name)
        if name.endswith(".csv"):
            return csv_files.read_csv(self.spark, path, schema)
        if schema:
            return self.spark.read.schema(schema).parquet(path)
        return layouts.read_parquet(self.spark, path)

    def read_all(self, names: Sequence[str]) -> list[DataFrame]:
        """Check that all named datasets are complete, then read them."""
        self.require(names)
        return run_concurrently(
            self.spark, [partial(self.read, name) for name in names]
        )

    def require(self, names: Iterable[str]) -> None:
        """Raise ``MissingInputError`` listing any missing or partially written datasets."""
        missing = [
            name for name in names if not is_complete(self.spark, self.path(name))
        ]
        if missing:
            raise MissingInputError(f"missing from {self.folder}: {', '.join(missing)}")
