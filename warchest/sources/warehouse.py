"""The output warehouse. Jobs modify only the subfolders they name, never the root folder itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warchest.codes import CODEBOOKS
from warchest.datasets import DATASETS, Dataset
from warchest.functions.literals import literal
from warchest.operators.records import REJECTION_TYPE
from warchest.operators.rows import union_all
from warchest.runs import ProgressTracker
from warchest.sources.files import Folder, ScratchFolder
from warchest.sources.table import Table

# Lineage columns identifying a record's source. For an archive, line_id is the line number within its member.
LINEAGE_SCHEMA = "run_date DATE, archive_id BIGINT, member STRING, line_id BIGINT"
LOADED, REJECTED = "loaded", "rejected"

_CURRENT = "current"


class Warehouse:
    """The tables under ``root``, which defaults to a scratch folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = Folder(spark, root) if root else ScratchFolder(spark, "warehouse")

    def table(self, name: str, schema: str, *partition_by: str) -> Table:
        """Return the partitioned table ``name``, creating it if it does not exist."""
        return Table(self.root / name, schema, partition_by).create_if_absent()

    def publish(self, df: DataFrame, name: str, edition: str = _CURRENT) -> DataFrame:
        """Overwrite one ``edition`` of the table ``name`` with ``df`` and read it back.

        Each edition is a partition that Spark stages and then commits, so a failed write leaves existing data intact.
        """
        table = Table(
            self.root / name,
            f"{df.schema.toNullable().toDDL()}, edition STRING",
            ["edition"],
        )
        table.replace(df.selectExpr("*", f"{literal(edition)} AS edition"), [[edition]])
        folder = self._edition(name, edition)
        if not folder.exists():
            df.limit(0).write.parquet(folder.path)
        return self.spark.read.schema(df.schema).parquet(folder.path)

    def has(self, name: str, edition: str = _CURRENT) -> bool:
        """Return whether the given ``edition`` of the table ``name`` has been published."""
        return self._edition(name, edition).exists()

    def read(self, name: str, edition: str = _CURRENT) -> DataFrame:
        """Read the rows last published to the given ``edition`` of the table ``name``."""
        return self.spark.read.parquet(self._edition(name, edition).path)

    def progress(self, job_name: str) -> ProgressTracker:
        """Return the persistent tracker of the steps that ``job_name`` has completed in this warehouse."""
        return ProgressTracker(self.root / f"progress/{job_name}")

    def staged(self, dataset: Dataset) -> Table:
        """Return the staging table of all typed records before quarantining, partitioned by cycle and snapshot."""
        schema = f"{record_schema(dataset)}, cycle_year INT, snapshot STRING"
        return Table(
            self.root / f"staged/{dataset.name}", schema, ["cycle_year", "snapshot"]
        )

    def raw(self, dataset: Dataset) -> Table:
        """Return a dataset's raw table (``outcome=loaded``) and quarantine (``outcome=rejected``), partitioned by cycle.

        They share a parent folder so that both are written in a single pass and replaced in a single commit.
        """
        schema = f"{record_schema(dataset)}, outcome STRING, cycle_year INT"
        return Table(
            self.root / f"raw/{dataset.name}", schema, ["outcome", "cycle_year"]
        )

    def loaded(self, dataset: Dataset) -> DataFrame:
        """Read the loaded records of a raw table, including lineage columns."""
        return (
            self.raw(dataset)
            .read()
            .filter(f"outcome = '{LOADED}'")
            .drop("outcome", "rejection")
        )

    def rejected(self, dataset: Dataset) -> DataFrame:
        """Read the quarantined records with their lineage, first validation error and original bytes."""
        rejected_df = self.raw(dataset).read().filter(f"outcome = '{REJECTED}'")
        return rejected_df.select(
            "cycle_year", "run_date", "archive_id", "member", "line_id", "rejection.*"
        )

    def dataset(self, name: str) -> DataFrame:
        """Read a raw table's declared columns and ``cycle_year``."""
        return self.loaded(DATASETS[name]).selectExpr(
            *DATASETS[name].columns, "cycle_year"
        )

    def location(self, name: str) -> Folder:
        """Return the storage location of a raw table's loaded records."""
        return self.root / f"raw/{name}/outcome={LOADED}"

    def codebook_entries(self) -> DataFrame:
        """Read the published lookup tables as rows of ``codebook``, ``code`` and ``description``."""
        return union_all(
            self.read(f"lookups/{name}").selectExpr(
                f"'{name}' AS codebook",
                f"{code_column} AS code",
                f"{label_column} AS description",
            )
            for name, (code_column, label_column) in CODEBOOKS.items()
        )

    def _edition(self, name: str, edition: str) -> Folder:
        return self.root / f"{name}/edition={edition}"


def record_schema(dataset: Dataset) -> str:
    """Return the DDL schema of a parsed record: typed fields, lineage columns and any rejection details."""
    return f"{dataset.exact_schema}, {LINEAGE_SCHEMA}, rejection {REJECTION_TYPE}"
