"""Named tables with declared schemas."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fareflow.schemas import TABLES
from fareflow.scratch import Scratch
from fareflow.sources import files


class TableStore(Protocol):
    """Storage backend for the tables in ``schemas.TABLES``: a directory or a database."""

    def load(self, name: str) -> DataFrame:
        """Load any table, declared or not, with its stored schema. Raise if it is missing."""

    def read(self, name: str) -> DataFrame:
        """Read a table's declared columns. Raise if the table or a column is missing."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""

    def draft_folder(self, scratch: Scratch) -> str:
        """Return the staging directory for Parquet files to be published by ``switch_to``."""

    def switch_to(self, staged_paths: Mapping[str, str]) -> None:
        """Replace the contents of each named table with the files at its staged path."""


@dataclass(frozen=True)
class TableFolder:
    """A directory that stores each table as ``<name>.parquet``, a file or a directory of files.

    Tables that are staged and then published, always as a group, alternate between two
    subdirectories instead. The latest manifest in ``_switches`` points to the active one, so
    publishing is atomic and copies no data.
    """

    spark: SparkSession
    root: str

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.schema(TABLES[name]).parquet(self._path(name))
        for file in df.inputFiles()[:1]:
            require_columns(
                files.read_parquet_column_names(self.spark, file),
                TABLES[name].names,
                name,
            )
        return df

    def replace(self, name: str, df: DataFrame) -> None:
        conform_to_schema(df, TABLES[name]).write.mode("overwrite").parquet(
            self._path(name)
        )

    def draft_folder(self, scratch: Scratch) -> str:
        return f"{self.root}/copy-{len(self._switches()) % 2}"

    def switch_to(self, staged_paths: Mapping[str, str]) -> None:
        manifest_path = f"{self.root}/_switches/{len(self._switches()):09d}.json"
        table_paths = {
            name: path.removeprefix(f"{self.root}/")
            for name, path in staged_paths.items()
        }
        files.write_note(self.spark, manifest_path, table_paths)

    def _switches(self) -> list[str]:
        return files.glob_paths(self.spark, f"{self.root}/_switches/*.json")

    def _path(self, name: str) -> str:
        manifests = self._switches()
        table_paths = (
            files.read_metadata_file(self.spark, max(manifests)) if manifests else {}
        )
        return f"{self.root}/{table_paths.get(name, f'{name}.parquet')}"


def require_columns(
    stored_columns: Iterable[str], required_columns: Iterable[str], table: str
) -> None:
    """Raise if a table lacks a column, which a declared schema would read as all null."""
    present = {name.lower() for name in stored_columns}
    if missing := [name for name in required_columns if name.lower() not in present]:
        raise ValueError(f"The table {table} lacks {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the ``TableFolder`` at ``data_dir``."""
    return TableFolder(spark, data_dir).read(name)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.select(*[col(field.name).cast(field.dataType) for field in schema])


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)
