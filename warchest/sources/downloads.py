"""Helpers for downloads. A download is the full file for one dataset and cycle as of a run date."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from warchest.datasets import Dataset
from warchest.functions.dates import current_cycle
from warchest.functions.literals import literal, is_in
from warchest.sources.files import materialize

FINAL_SNAPSHOT = "final"


class Download(NamedTuple):
    """The composite key that identifies the lines of one download."""

    dataset: str
    cycle_year: int
    run_date: date

    @classmethod
    def of_step(cls, step: str) -> Download:
        dataset, cycle, run_date = step.rsplit("_", 2)
        return cls(dataset, int(cycle), date.fromisoformat(run_date))

    @property
    def step(self) -> str:
        """The step name used for this download in a job's progress tracker."""
        return f"{self.dataset}_{self.cycle_year}_{self.run_date}"

    @property
    def snapshot(self) -> str:
        """The snapshot name. Past cycles rarely change and keep one snapshot; other cycles keep one per run date."""
        return (
            FINAL_SNAPSHOT
            if self.cycle_year < current_cycle(self.run_date)
            else self.run_date.isoformat()
        )


DOWNLOAD_COLUMNS = list(Download._fields)


def filter_lines_by_datasets(
    lines: DataFrame, datasets: Iterable[Dataset]
) -> DataFrame:
    """Return only the lines that belong to ``datasets``."""
    return lines.filter(is_in("dataset", [dataset.name for dataset in datasets]))


def list_downloads(lines: DataFrame) -> list[Download]:
    """Return the downloads in ``lines``, oldest first, with at most one per dataset, cycle and run date."""
    downloads = [
        Download(*row) for row in lines.select(*DOWNLOAD_COLUMNS).distinct().collect()
    ]
    return sorted(downloads, key=lambda download: (download.run_date, download))


def sorted_into_folders(lines: DataFrame, *columns: str) -> DataFrame:
    """Materialize ``lines`` partitioned by ``columns`` in one pass, so that later loads avoid repeated full scans."""
    return materialize(lines, "lines", columns)


def get_latest_downloads(
    downloads: Iterable[Download],
    slot: Callable[[Download], Hashable] = lambda download: None,
) -> list[Download]:
    """Return the last download in input order for each dataset, cycle and ``slot`` key."""
    return list(
        {(*download[:2], slot(download)): download for download in downloads}.values()
    )


def group_by_run_date(downloads: Iterable[Download]) -> dict[date, list[Download]]:
    """Group ``downloads`` by run date, preserving input order."""
    downloads_by_date: dict[date, list[Download]] = {}
    for download in downloads:
        downloads_by_date.setdefault(download.run_date, []).append(download)
    return downloads_by_date


def filter_downloads_by_dataset(
    downloads: Iterable[Download], dataset: Dataset
) -> list[Download]:
    return [download for download in downloads if download.dataset == dataset.name]


def build_download_predicate(downloads: Iterable[Download]) -> str:
    """Build a SQL predicate that matches the rows of ``downloads`` and can be pushed down to Parquet."""
    dates_by_dataset_cycle: dict[tuple[str, int], list[date]] = {}
    for dataset, cycle, run_date in downloads:
        dates_by_dataset_cycle.setdefault((dataset, cycle), []).append(run_date)
    conditions = (
        f"(dataset = {literal(dataset)} AND cycle_year = {cycle} AND {is_in('run_date', run_dates)})"
        for (dataset, cycle), run_dates in dates_by_dataset_cycle.items()
    )
    return " OR ".join(conditions) or "false"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read unzipped files as ``raw_line`` bytes, preserving invalid UTF-8, with the file name in ``member``."""
    lines = spark.read.text(path, lineSep="\n")
    return lines.selectExpr(
        "_metadata.file_name AS member", "CAST(value AS BINARY) AS raw_line"
    )
