"""Read the raw exports in an input directory as batch or streaming DataFrames."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from orderloom.session import run_concurrently
from orderloom.sources.csv_files import CsvLayout, has_single_line_records, parse_field
from orderloom.sources.files import (
    MissingInputError,
    exists,
    join_path,
    get_size_in_bytes,
)
from orderloom.sources.parquet_files import (
    read_validated_stream,
    read_column_names,
    find_file_with_missing_columns,
)
from orderloom.sources.schemas import EXPORT_SCHEMAS, SCHEMAS
from orderloom.sources.scratch import materialize

FORMATS = ("parquet", "csv")
# Cap the files per micro-batch so that little work is lost if a stream stops during a long backlog.
FILES_PER_BATCH = 10_000
# By default Spark ignores files over a week older than the newest, such as late-arriving copies.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class RawTables:
    """A reader for a directory with one ``<table>.parquet`` or ``<table>.csv`` per table.

    Each may be a single file or a directory of files. ``file_names`` maps table names to file names
    (without extension) for tables that the source system exports under a different name.
    """

    spark: SparkSession
    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, dropping any undeclared columns."""
        path = self._path(name)
        if path.endswith(".parquet"):
            return self._parquet(name, path)
        return self._csv(name, self.spark.read, path)

    def columnar(self, name: str) -> DataFrame:
        """Read a table for repeated scans, materializing CSV as Parquet so it is parsed once."""
        df = self.table(name)
        return materialize(df) if self._path(name).endswith(".csv") else df

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
        )
        path = self._path(name)
        # A file stream treats a plain path as a directory; a glob can also match a single file.
        pattern = join_path(self.folder, f"{{{path.rpartition('/')[2]}}}")
        if path.endswith(".parquet"):
            return read_validated_stream(reader, pattern, SCHEMAS[name], name)
        return self._csv(name, reader, pattern)

    def paths(self, names: Iterable[str] = SCHEMAS) -> dict[str, str]:
        """Return the path of each named table that exists."""
        return {name: path for name in names if (path := self._find(name))}

    def sizes(self, names: Iterable[str] = SCHEMAS) -> dict[str, int]:
        """Return the size in bytes of each named table that exists."""
        return {
            name: get_size_in_bytes(self.spark, path)
            for name, path in self.paths(names).items()
        }

    def validate(self, names: Iterable[str] = EXPORT_SCHEMAS) -> None:
        """Raise ``MissingInputError`` listing any tables that are missing or lack columns."""
        errors = run_concurrently(
            self.spark, [partial(self._problem, name) for name in names]
        )
        if any(errors):
            raise MissingInputError("; ".join(filter(None, errors)))

    def _problem(self, name: str) -> str | None:
        try:
            self.table(name)
        except MissingInputError as error:
            return str(error)
        return None

    def _candidates(self, name: str) -> list[str]:
        return [
            f"{self.file_names.get(name, name)}.{extension}" for extension in FORMATS
        ]

    def _find(self, name: str) -> str | None:
        paths = [
            join_path(self.folder, candidate) for candidate in self._candidates(name)
        ]
        return next((path for path in paths if exists(self.spark, path)), None)

    def _path(self, name: str) -> str:
        path = self._find(name)
        if path is None:
            expected_names = " or ".join(self._candidates(name))
            raise MissingInputError(
                f"table {name}: no {expected_names} in {self.folder}"
            )
        return path

    def _parquet(self, name: str, path: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[name]).parquet(path)
        input_files = sorted(map(unquote, df.inputFiles()))
        if input_files:
            _require_columns(
                name, input_files[0], read_column_names(self.spark, input_files[0])
            )
        if input_files[1:] and (
            schema_mismatch := find_file_with_missing_columns(
                self.spark, path, SCHEMAS[name]
            )
        ):
            raise _missing_columns_error(name, *schema_mismatch)
        return df

    def _csv(
        self, name: str, reader: DataFrameReader | DataStreamReader, path: str
    ) -> DataFrame:
        layout = CsvLayout.of(self.spark, self._path(name))
        _require_columns(name, self._path(name), layout.columns)
        raw_df = layout.read_as_text(
            reader, path, has_single_line_records(self.spark, name)
        )
        return raw_df.select([parse_field(column, name) for column in SCHEMAS[name]])


def _missing_columns_error(
    table: str, path: str, missing_columns: list[str]
) -> MissingInputError:
    return MissingInputError(
        f"table {table}: no column {', '.join(missing_columns)} in {path}"
    )


def _require_columns(table: str, path: str, actual_columns: list[str]) -> None:
    if missing_columns := [
        column for column in SCHEMAS[table].names if column not in actual_columns
    ]:
        raise _missing_columns_error(table, path, missing_columns)
