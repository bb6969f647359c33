"""Ingest the publisher's ZIP archives into raw tables: bulk load, resumable backfill and end-to-end dashboard job."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from warchest.codes import DEFAULT_CYCLES
from warchest.datasets import Dataset, select_datasets
from warchest.functions.literals import literal, is_in
from warchest.functions.money import total
from warchest.functions.text import line_text
from warchest.ingest.loading import (
    IS_LOADED,
    IS_REJECTED,
    load_records,
    read_raw_control_metrics,
    stage_records,
)
from warchest.operators.records import parse_records
from warchest.operators.rows import aggregate, union_all
from warchest.plans.cards import top_recipients
from warchest.plans.models import Cycles, ModelCatalog
from warchest.plans.publish import publish_mart
from warchest.runs import run_sequentially, run_concurrently
from warchest.sources.archives import ExtractedArchives, open_archives
from warchest.sources.downloads import Download
from warchest.sources.inputs import TableFolder
from warchest.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_UNREADABLE_SCHEMA = "archive_id BIGINT, archive_path STRING, error STRING, dataset STRING, cycle_year INT"


class Batch(NamedTuple):
    """All archives for one dataset and cycle. The ``edition`` hash changes when one is added, removed or refetched."""

    dataset: str
    cycle_year: int
    edition: int

    @property
    def step(self) -> str:
        return f"{self.dataset}-{self.cycle_year}-{self.edition % 2**64:016x}"


class ArchiveIngest:
    """Loads the archives in ``source`` into ``warehouse``: extract, stage as typed Parquet, overwrite the raw cycle."""

    def __init__(
        self,
        warehouse: Warehouse,
        source: str,
        datasets: Iterable[str | Dataset] | None = None,
        cycles: Cycles = None,
        run_date: date | None = None,
        extra_date_formats: Sequence[str] = (),
    ) -> None:
        self.warehouse = warehouse
        self.datasets = select_datasets(datasets)
        self.run_date = run_date or date.today()
        self.extra_date_formats = extra_date_formats
        self._archives = open_archives(warehouse.spark, source)
        self._unreadable = warehouse.table(
            "quarantine/archives", _UNREADABLE_SCHEMA, "dataset", "cycle_year"
        )
        self._progress = warehouse.progress("archives")

        selected = self._archives.filter(
            is_in("dataset", [dataset.name for dataset in self.datasets])
        )
        selected = (
            selected if cycles is None else selected.filter(is_in("cycle_year", cycles))
        )
        edition_hash = "bit_xor(xxhash64(archive_id, archive_path, fetched_at))"
        self.batches = sorted(
            Batch(*row)
            for row in aggregate(
                selected, Batch._fields[:2], edition=edition_hash
            ).collect()
        )

    def unfinished(self) -> list[Batch]:
        """Return the batches that have no checkpoint for their current ``edition``."""
        return [batch for batch in self.batches if batch.step not in self._progress]

    def load(self, batches: Sequence[Batch]) -> None:
        """Load ``batches``, overwriting their output from any earlier or interrupted runs.

        Datasets load concurrently, each with all its cycles in one pass. On failure, each remaining batch is retried
        once on its own. If a retry fails, the error is raised after all other batches are loaded and checkpointed.
        """
        loaded: set[Batch] = set()
        try:
            self._load_together(batches, loaded)
        except Exception:
            failed = [batch for batch in batches if batch not in loaded]
            log.warning(
                "Loading failed; trying %d cycles once more, one by one",
                len(failed),
                exc_info=True,
            )
            run_sequentially(lambda batch: self._load_together([batch], loaded), failed)

    def control_totals(self) -> DataFrame:
        """Compute archive, row, non-null value and amount totals per dataset and cycle from the written tables."""
        return aggregate(
            self._archives_and_records(),
            ["dataset", "cycle_year"],
            archives="count(archive_path)",
            unreadable="count(error)",
            loaded_rows=f"count_if({IS_LOADED})",
            rejected_rows=f"count_if({IS_REJECTED})",
            filled_values=f"sum(if({IS_LOADED}, filled_values, 0))",
            amount=total("amount", where=IS_LOADED),
        )

    def ledger(self) -> DataFrame:
        """Return each archive's load status and row counts. Archives whose path matches no dataset are ``ignored``."""
        ignored = self._archives.filter("dataset IS NULL").select("archive_id")
        return aggregate(
            union_all([self._archives_and_records(), ignored]),
            ["archive_id"],
            status="if(count(dataset) = 0, 'ignored', if(count(error) > 0, 'unreadable', 'loaded'))",
            loaded_rows=f"count_if({IS_LOADED})",
            rejected_rows=f"count_if({IS_REJECTED})",
        )

    def _load_together(self, batches: Sequence[Batch], loaded: set[Batch]) -> None:
        if not batches:
            return

        def load_dataset(dataset: Dataset) -> None:
            if dataset_batches := [
                batch for batch in batches if batch.dataset == dataset.name
            ]:
                self._stage_and_load(
                    dataset,
                    lines.filter(_batch_predicate(dataset_batches)),
                    [batch.cycle_year for batch in dataset_batches],
                )
                for batch in dataset_batches:
                    self._progress.finish(batch.step)
                loaded.update(dataset_batches)

        with ExtractedArchives(
            self._archives.filter(_batch_predicate(batches))
        ) as extracted:
            self._unreadable.replace(
                extracted.unreadable(), [batch[:2] for batch in batches]
            )
            lines = extracted.lines().selectExpr(
                "*", f"{literal(self.run_date)} AS run_date"
            )
            run_concurrently(self.warehouse.spark, load_dataset, self.datasets)

    def _stage_and_load(
        self, dataset: Dataset, lines: DataFrame, cycles: Sequence[int]
    ) -> None:
        records = parse_records(lines, dataset, self.extra_date_formats)
        downloads = [Download(dataset.name, cycle, self.run_date) for cycle in cycles]
        load_records(
            self.warehouse,
            dataset,
            stage_records(self.warehouse, dataset, records, downloads),
            cycles,
        )

    def _archives_and_records(self) -> DataFrame:
        archives = self._archives.select(
            "dataset", "cycle_year", "archive_id", "archive_path"
        )
        dfs = [
            archives,
            self._unreadable.read().drop("archive_path"),
            read_raw_control_metrics(self.warehouse, self.datasets),
        ]
        return union_all(dfs).filter(_batch_predicate(self.batches))


def bulk_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Iterable[str | Dataset] | None = None,
    cycles: Cycles = None,
    run_date: date | None = None,
    extra_date_formats: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Load the zipped bulk files for the given datasets and cycles (default: all) and return control totals.

    ``data_dir`` contains either a ``bulk_archives`` table or the ZIP files. Only the loaded cycles are overwritten.
    Records with oversized fields are quarantined, and unreadable archives are listed in ``quarantine/archives``.
    ``run_date`` (default: today) identifies the staged snapshot of a cycle that is still open.
    """
    ingest = ArchiveIngest(
        Warehouse(spark, output),
        data_dir,
        datasets,
        cycles,
        run_date,
        extra_date_formats,
    )
    ingest.load(ingest.batches)
    return ingest.control_totals()


def bulk_ingest_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Sequence[str | Dataset] | None = None,
    cycles: Cycles = None,
    run_date: date | None = None,
    extra_date_formats: Sequence[str] = (),
    sittings: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Backfill the batches that have no checkpoint in ``output``, and return the load status of all archives.

    The work is split into ``sittings`` passes, which limits how much is extracted but not yet loaded if a run crashes.
    Each pass ends before the next resumes from the stored checkpoints, just like a restart after a crash.
    """
    root = Warehouse(spark, output).root.path
    failed: set[Batch] = set()

    def run_pass(remaining_passes: int) -> ArchiveIngest:
        ingest = ArchiveIngest(
            Warehouse(spark, root),
            data_dir,
            datasets,
            cycles,
            run_date,
            extra_date_formats,
        )
        pending = [batch for batch in ingest.unfinished() if batch not in failed]
        pass_batches = pending[: len(pending) // remaining_passes]
        try:
            ingest.load(pass_batches)
        finally:
            failed.update(set(pass_batches) & set(ingest.unfinished()))
        return ingest

    return run_sequentially(run_pass, range(max(sittings, 1), 0, -1))[-1].ledger()


def archives_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    cycle: int = DEFAULT_CYCLES[-1],
    output: str | None = None,
) -> DataFrame:
    """Load one cycle's contribution, linkage and candidate archives, build the mart and return the top recipients."""
    warehouse = Warehouse(spark, output)
    datasets = select_datasets(
        ["individual_contributions", "cand_comm_linkage", "candidate_master"]
    )
    for dataset in datasets:
        warehouse.raw(dataset).create_if_absent()
    ingest = ArchiveIngest(warehouse, data_dir, datasets, [cycle])
    ingest.load(ingest.batches)
    models = ModelCatalog(
        warehouse,
        [cycle],
        codebook_entries=TableFolder(spark, data_dir).codebook_entries(),
    )
    totals = publish_mart(models, "agg_indiv_contr_by_cand", warehouse)
    return top_recipients(totals)


def zip_member_scan(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the lines of each archive's top-level members as valid UTF-8, and record any unreadable archives."""
    warehouse = Warehouse(spark, output)
    text_expr = f"{line_text('raw_line')} AS line_text"
    with ExtractedArchives(open_archives(spark, data_dir)) as extracted:
        if unreadable_count := warehouse.publish(
            extracted.unreadable(), "unzipped/unreadable_archives"
        ).count():
            log.warning(
                "%d archives are unreadable; see unzipped/unreadable_archives",
                unreadable_count,
            )
        lines = extracted.lines().selectExpr(
            "archive_id", "member", "line_id AS line_no", text_expr
        )
        return warehouse.publish(lines, "unzipped/lines")


def _batch_predicate(batches: Iterable[Batch]) -> str:
    cycles_by_dataset: dict[str, list[int]] = {}
    for batch in batches:
        cycles_by_dataset.setdefault(batch.dataset, []).append(batch.cycle_year)
    return (
        " OR ".join(
            f"dataset = '{name}' AND {is_in('cycle_year', cycles)}"
            for name, cycles in cycles_by_dataset.items()
        )
        or "false"
    )
