"""Load data using schemas from the publisher's data dictionaries, so that schema changes need no code changes."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from warchest.datasets import DATASETS, Dataset, Field, select_datasets
from warchest.functions.casts import exceeds_size
from warchest.functions.literals import literal, is_in
from warchest.ingest.documentation import (
    parse_dictionary_records,
    build_datasets_from_dictionaries,
)
from warchest.ingest.loading import IS_LOADED, load_records
from warchest.operators.records import parse_records, split_fields
from warchest.operators.rows import aggregate, create_literal_df, union_all
from warchest.runs import run_concurrently
from warchest.sources.downloads import (
    build_download_predicate,
    filter_lines_by_datasets,
    list_downloads,
    get_latest_downloads,
    filter_downloads_by_dataset,
)
from warchest.sources.inputs import TableFolder
from warchest.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_TOTAL_TYPE = "DECIMAL(38,4)"
_METRICS_SCHEMA = (
    f"dataset STRING, cycle_year INT, attribute STRING, loaded_rows BIGINT, filled BIGINT, total {_TOTAL_TYPE}, "
    "rejected BIGINT"
)


def dictionary_driven_load(
    spark: SparkSession,
    data_dir: str,
    *,
    dictionaries: str | None = None,
    datasets: Iterable[str | Dataset] | None = None,
    cycles: Sequence[int] | None = None,
    absent: Collection[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load each cycle's latest download using the field names, order, types and limits in its data dictionary.

    ``dictionaries`` is a directory of ``<dataset>.csv`` files; by default, the latest stored version of each is used.
    ``absent`` lists the attributes that are missing from the input and load as null; it defaults to those not declared
    in ``DATASETS``. Datasets without a dictionary are skipped and listed in ``documentation/undocumented``.

    Returns control totals per attribute, read back from the raw tables. ``rejected`` counts the records that exceed
    that attribute's width or precision.
    """
    warehouse = Warehouse(spark, output)
    tables = TableFolder(spark, data_dir)
    selected = select_datasets(datasets)
    files = (
        _read_dictionary_files(spark, dictionaries)
        if dictionaries
        else tables.documentation("dictionary_csv")
    )
    documented = build_datasets_from_dictionaries(
        parse_dictionary_records(files), selected
    )
    undocumented = sorted(
        {dataset.name for dataset in selected}
        - {dataset.name for dataset in documented}
    )
    warehouse.publish(
        create_literal_df(spark, zip(undocumented), "dataset STRING"),
        "documentation/undocumented",
    )
    if undocumented:
        log.warning(
            "Skipping the datasets without a data dictionary: %s",
            ", ".join(undocumented),
        )

    lines = filter_lines_by_datasets(tables.lines(), documented)
    lines = lines if cycles is None else lines.filter(is_in("cycle_year", cycles))
    downloads = get_latest_downloads(list_downloads(lines))

    def load_dataset(dataset: Dataset) -> DataFrame:
        dataset_downloads = filter_downloads_by_dataset(downloads, dataset)
        source_dataset = _drop_absent_fields(dataset, absent)
        loaded_cycles = [download.cycle_year for download in dataset_downloads]
        load_records(
            warehouse,
            dataset,
            parse_records(
                lines.filter(build_download_predicate(dataset_downloads)),
                source_dataset,
            ),
            loaded_cycles,
        )
        return _compute_attribute_metrics(
            warehouse, dataset, source_dataset.fields, loaded_cycles
        )

    return union_all(
        [
            create_literal_df(spark, [], _METRICS_SCHEMA),
            *run_concurrently(spark, load_dataset, documented),
        ]
    )


def _read_dictionary_files(spark: SparkSession, dictionary_dir: str) -> DataFrame:
    return spark.read.text(
        dictionary_dir, wholetext=True, pathGlobFilter="*.csv"
    ).selectExpr(
        "0L AS file_id",
        "substring_index(_metadata.file_name, '.', 1) AS subject",
        "_metadata.file_modification_time AS fetched_at",
        "value AS body",
    )


def _drop_absent_fields(dataset: Dataset, absent: Collection[str] | None) -> Dataset:
    undeclared = set(dataset.columns) - set(DATASETS[dataset.name].columns)
    missing = undeclared if absent is None else set(map(str.lower, absent))
    return replace(
        dataset,
        fields=tuple(field for field in dataset.fields if field.name not in missing),
    )


def _compute_attribute_metrics(
    warehouse: Warehouse,
    dataset: Dataset,
    source_fields: Sequence[Field],
    cycles: Sequence[int],
) -> DataFrame:
    """Compute metrics in one scan of ``cycles``, re-splitting rejected records' raw bytes to find every violation."""
    records = warehouse.raw(dataset).read().filter(is_in("cycle_year", cycles))
    records = records.selectExpr(
        "*", f"{split_fields('rejection.raw_line', len(source_fields))} AS texts"
    )
    violation_exprs = {
        field: exceeds_size(f"get(texts, {position})", field.column, field)
        for position, field in enumerate(source_fields)
    }

    def build_metrics_struct(field: Field) -> str:
        value = f"if({IS_LOADED}, {field.column}, NULL)"
        is_number = field.parse_as in ("number", "integer")
        return f"""struct(
            {literal(field.name)} AS attribute, count_if({IS_LOADED}) AS loaded_rows, count({value}) AS filled,
            try_cast({f"try_sum({value})" if is_number else "NULL"} AS {_TOTAL_TYPE}) AS total,
            count_if({violation_exprs.get(field, "false")}) AS rejected
        )"""

    # Placeholder rows ensure that empty cycles still appear in the result.
    cycle_placeholders = create_literal_df(
        warehouse.spark, zip(cycles), "cycle_year INT"
    )
    metrics_expr = f"array({', '.join(map(build_metrics_struct, dataset.fields))})"
    cycle_metrics = aggregate(
        union_all([records, cycle_placeholders]),
        ["cycle_year"],
        attributes=metrics_expr,
    )
    return cycle_metrics.selectExpr(
        f"{literal(dataset.name)} AS dataset", "cycle_year", "inline(attributes)"
    )
