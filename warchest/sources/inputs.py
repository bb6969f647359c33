"""Job inputs: a folder of ``<table>.parquet`` files or folders, or a warehouse populated by ingest."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from warchest.datasets import DATASETS, SUMMARY_DATASETS
from warchest.sources.files import Folder
from warchest.sources.warehouse import Warehouse


class RawTables(Protocol):
    """A storage-independent interface to loaded datasets and their codebooks."""

    def dataset(self, name: str) -> DataFrame:
        """Read a dataset's declared columns and ``cycle_year``."""

    def location(self, name: str) -> Folder:
        """Return the storage location of a dataset that has its own table."""

    def codebook_entries(self) -> DataFrame:
        """Read the codebooks as rows of ``codebook``, ``code`` and ``description``."""


class TableFolder:
    """A folder of Parquet input tables. Schemas are explicit, so opening a table reads no files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def dataset(self, name: str) -> DataFrame:
        schema = f"{DATASETS[name].compact_schema}, cycle_year INT"
        if name not in SUMMARY_DATASETS:
            return self._read(name, schema)
        summaries_df = self._read("financial_summaries", f"dataset STRING, {schema}")
        return summaries_df.filter(f"dataset = '{name}'").drop("dataset")

    def codebook_entries(self) -> DataFrame:
        return self._read(
            "codebooks", "codebook STRING, code STRING, description STRING"
        )

    def lines(self) -> DataFrame:
        """Read the unzipped lines. Lines with the same dataset, cycle and run date form one full-file download."""
        schema = "line_id BIGINT, dataset STRING, cycle_year INT, run_date DATE, raw_line BINARY"
        return self._read("bulk_lines", schema)

    def archives(self) -> DataFrame:
        """Read the ZIP archives, one per row."""
        schema = "archive_id BIGINT, archive_path STRING, fetched_at TIMESTAMP_NTZ, zip_bytes BINARY"
        return self._read("bulk_archives", schema)

    def documentation(self, kind: str) -> DataFrame:
        """Read the saved versions of the publisher's documentation for the given ``kind``."""
        schema = "file_id BIGINT, kind STRING, subject STRING, fetched_at TIMESTAMP_NTZ, body STRING"
        return (
            self._read("metadata_files", schema).filter(f"kind = '{kind}'").drop("kind")
        )

    def location(self, name: str) -> Folder:
        return self.folder / f"{name}.parquet"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.folder.spark.read.schema(schema).parquet(
            self.location(table_name).path
        )


def open_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Open ``data_dir`` as a warehouse or a table folder, so that models and analyses also run on ingest output."""
    tables = TableFolder(spark, data_dir)
    return Warehouse(spark, data_dir) if tables.folder.exists("raw") else tables
