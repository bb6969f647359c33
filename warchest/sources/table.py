"""A partitioned Parquet table with an explicit schema and partition-level overwrites."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from warchest.functions.literals import Scalar
from warchest.sources.files import Folder

_SCHEMA_FILE = "_schema.ddl"


class Table:
    """A Parquet table. ``schema`` is a DDL string ending with the ``partition_by`` columns, which must be non-null."""

    def __init__(
        self, folder: Folder, schema: str, partition_by: Sequence[str]
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.partition_by = list(partition_by)

    def create_if_absent(self) -> Table:
        """Create an empty table if none exists. Existing tables are never altered; a schema mismatch is an error."""
        existing_schema = (
            self.folder.read_text(_SCHEMA_FILE)
            if self.folder.exists(_SCHEMA_FILE)
            else ""
        )
        if not existing_schema:
            self.folder.write_text(_SCHEMA_FILE, self.schema)
        elif existing_schema != self.schema and _parse_column_types(
            existing_schema
        ) != _parse_column_types(self.schema):
            raise ValueError(
                f"{self.folder.path} was created as ({existing_schema}) and cannot take ({self.schema})"
            )
        return self

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)

    def partition_values(self) -> list[str]:
        """Return the existing values of the first partition column."""
        prefix = f"{self.partition_by[0]}="
        return [
            name.removeprefix(prefix)
            for name in self.folder.names()
            if name.startswith(prefix)
        ]

    def replace(
        self, df: DataFrame, partitions: Iterable[Sequence[Scalar]] = ()
    ) -> None:
        """Overwrite only the partitions present in ``df``, and truncate any listed ``partitions`` that get no rows.

        Columns are matched by name, case-insensitively; missing columns are null and extra ones are ignored. Spark
        stages the new files and commits them once all tasks have succeeded, so a failed job leaves the existing data
        readable.
        """
        df = df.to(self._struct)
        partition_folders = [self._partition(values) for values in partitions]
        previous_files = [folder.any_name() for folder in partition_folders]
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.partition_by).parquet(self.folder.path)
        for folder, previous_file in zip(partition_folders, previous_files):
            # File names are unique per write, so a partition that still has an old file received no rows.
            if previous_file and folder.exists(previous_file):
                df.drop(*self.partition_by).limit(0).write.mode("overwrite").parquet(
                    folder.path
                )

    @cached_property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _partition(self, values: Sequence[Scalar]) -> Folder:
        return self.folder / "/".join(
            f"{name}={value}"
            for name, value in zip(self.partition_by, values, strict=True)
        )


def _parse_column_types(schema: str) -> dict[str, DataType]:
    return {field.name.lower(): field.dataType for field in StructType.fromDDL(schema)}
