"""The daily build: publish the views, rebuild the marts in dependency order, run the data quality checks."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from warchest.codes import DEFAULT_CYCLES
from warchest.operators.rows import control_totals
from warchest.plans.models import (
    MODELS,
    TABLE,
    VIEW,
    Cycles,
    ModelCatalog,
    edition_name,
)
from warchest.plans.publish import publish_mart, publish_view, read_mart
from warchest.quality.marts import CHECKED_MARTS, mart_checks
from warchest.quality.sources import source_checks
from warchest.runs import ProgressTracker, run_concurrently, run_with_retry
from warchest.sources.warehouse import Warehouse

_COMPLETE_MARKER = "complete"


def resolve_dependencies(names: Iterable[str]) -> list[str]:
    """Return the named models and their transitive dependencies, in build order."""
    required = set(names)
    if unknown := sorted(required - MODELS.keys()):
        raise ValueError(f"Unknown models {unknown}; choose from {list(MODELS)}")
    for name in reversed(MODELS):
        if name in required:
            required.update(MODELS[name].reads)
    return [name for name in MODELS if name in required]


def build_marts(
    models: ModelCatalog,
    warehouse: Warehouse,
    names: Iterable[str],
    progress: ProgressTracker | None = None,
) -> None:
    """Publish the named models and their dependencies. Independent marts are built concurrently.

    A failed mart is retried once. Marts that ``progress`` lists as finished are read instead of rebuilt.
    """

    def build_mart(name: str) -> None:
        if progress is not None and name in progress:
            models[name] = read_mart(warehouse, name, models.cycles)
            publish_view(models, name)
            return
        run_with_retry(lambda: publish_mart(models, name, warehouse), name)
        if progress is not None:
            progress.finish(name)

    names = resolve_dependencies(names)
    for name in names:
        if MODELS[name].materialized == VIEW:
            publish_view(models, name)
    pending = [name for name in names if MODELS[name].materialized == TABLE]
    while pending:
        ready = [
            name for name in pending if set(MODELS[name].reads).isdisjoint(pending)
        ]
        run_concurrently(warehouse.spark, build_mart, ready)
        pending = [name for name in pending if name not in ready]


def warehouse_daily_build(
    spark: SparkSession,
    data_dir: str,
    *,
    cycles: Cycles = DEFAULT_CYCLES,
    model_names: Iterable[str] | None = None,
    run_date: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build all twelve models, or the named ones and their dependencies, and return each one's row count and total.

    Source and mart check results are written to ``<output>/quality``; failed checks do not fail the build.
    When rerun for the same day and cycles, an interrupted build resumes after its last finished mart, and a
    completed build starts from scratch.
    """
    warehouse = Warehouse(spark, output)
    models = ModelCatalog.open(spark, data_dir, cycles)
    names = resolve_dependencies(MODELS if model_names is None else model_names)
    progress = _resume_or_start_build(
        warehouse, run_date or date.today(), models.cycles
    )

    def build_and_check_marts() -> None:
        build_marts(models, warehouse, names, progress)
        if marts_to_check := [name for name in CHECKED_MARTS if name in names]:
            warehouse.publish(
                mart_checks(models, marts_to_check), "quality/mart_checks"
            )

    def check_sources() -> None:
        warehouse.publish(
            source_checks(spark, models.tables, models.cycles), "quality/source_checks"
        )

    run_concurrently(spark, lambda step: step(), [build_and_check_marts, check_sources])
    progress.finish(_COMPLETE_MARKER)
    published = {
        (name, MODELS[name].materialized): (spark.table(name), MODELS[name].amount)
        for name in names
    }
    return control_totals(spark, published, ["model", "materialized"])


def _resume_or_start_build(
    warehouse: Warehouse, run_date: date, cycles: list[int] | None
) -> ProgressTracker:
    """Return the tracker for the day's latest build if it is incomplete and for the same cycles, else a new one."""
    edition = edition_name(cycles)
    day_prefix = f"daily_build/{run_date}"
    build_count = len((warehouse.root / f"progress/{day_prefix}").names())
    latest_progress = warehouse.progress(f"{day_prefix}/{build_count}")
    if edition in latest_progress and _COMPLETE_MARKER not in latest_progress:
        return latest_progress
    new_progress = warehouse.progress(f"{day_prefix}/{build_count + 1}")
    new_progress.finish(edition)
    return new_progress
