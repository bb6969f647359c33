"""Data quality audits for raw lines: encoding repairs, rejected records and values cast to null."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from warchest.datasets import DATASETS, Field
from warchest.functions.casts import (
    SLASHED_DATE_FORMAT,
    is_number,
    parse_date,
    parse_number,
)
from warchest.functions.literals import is_in
from warchest.functions.text import clean_line, is_nonblank_line, strip_invalid_utf8
from warchest.operators.records import split_records
from warchest.operators.rows import aggregate, union_all
from warchest.sources.downloads import DOWNLOAD_COLUMNS
from warchest.sources.files import materialize
from warchest.sources.inputs import TableFolder
from warchest.sources.warehouse import Warehouse

_MAX_FIELD_COUNT = max(len(dataset.fields) for dataset in DATASETS.values())


def line_repair_cleanup(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each download as cleaned UTF-8, and report whether each line was repaired and has the expected field count.

    Large downloads are split across several files. Reading them in filename order preserves the line order.
    """
    lines = _read_known_dataset_lines(spark, data_dir)
    is_repaired = (
        f"octet_length({strip_invalid_utf8('raw_line')}) != octet_length(raw_line)"
    )
    cleaned = lines.selectExpr(
        "*", f"{clean_line('raw_line')} AS cleaned", f"{is_repaired} AS repaired"
    )

    sort_keys = [*DOWNLOAD_COLUMNS, "line_id"]
    sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_lines = sorted_lines.selectExpr(
        *DOWNLOAD_COLUMNS, f"{clean_line('raw_line')} AS cleaned"
    )
    output_dir = Warehouse(spark, output).root / "cleaned_lines"
    writer = sorted_lines.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(*DOWNLOAD_COLUMNS).text(output_dir.path, lineSep="\n")

    delimiter_count = "octet_length(cleaned) - octet_length(replace(cleaned, '|', ''))"
    field_count_cases = " ".join(
        f"WHEN '{name}' THEN {len(dataset.fields)}"
        for name, dataset in DATASETS.items()
    )
    shape = """CASE WHEN field_count = 0 THEN 'blank' WHEN field_count < declared THEN 'short'
                    WHEN field_count = declared THEN 'full' ELSE 'long' END"""
    return cleaned.selectExpr(
        "*",
        f"if(trim(cleaned) = '', 0, {delimiter_count} + 1) AS field_count",
        f"CASE dataset {field_count_cases} END AS declared",
    ).selectExpr(
        "line_id", "dataset", "cleaned", "repaired", "field_count", f"{shape} AS shape"
    )


def load_rejected_rows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine records in any download that exceed a declared width or precision, and report the first invalid field.

    ``<output>/quarantine/records`` also stores their original bytes. The job fails unless the loadable, rejected and
    blank line counts reconcile with an independent count of the input.
    """
    lines = _read_known_dataset_lines(spark, data_dir)
    field_text = "get(texts, field.position)"
    exceeds_limit = f"if(field.type = 'STRING', length({field_text}) > field.size, {_overflows_type(field_text, 'field.type')})"
    violations = f"filter({_declared_fields(lambda field: field.size is not None)}, field -> {exceeds_limit})"
    rejection = """struct(
        line_id, dataset, cycle_year, run_date, faults[0].name AS field_name, texts[faults[0].position] AS field_text,
        if(faults[0].type = 'STRING', 'width', 'precision') AS reason, size(faults) AS bad_fields, raw_line
    )"""
    records = split_records(lines, _MAX_FIELD_COUNT).selectExpr(
        "*", f"{violations} AS faults"
    )
    # All loadable records share a null grouping key, so each task shuffles only its rejections and a single count.
    grouped = aggregate(
        records,
        [f"if(size(faults) > 0, {rejection}, NULL) AS rejection"],
        records="count(*)",
    )
    grouped = materialize(grouped, "rejections")
    rejected = grouped.filter("rejection IS NOT NULL").select("rejection.*")
    quarantine = Warehouse(spark, output).publish(rejected, "quarantine/records")

    line_counts = union_all(
        [
            lines.selectExpr(
                "1 AS received", f"int(NOT {is_nonblank_line('raw_line')}) AS blank"
            ),
            grouped.filter("rejection IS NULL").selectExpr("records AS loadable"),
            quarantine.selectExpr("1 AS rejected"),
        ]
    )
    totals = aggregate(
        line_counts,
        [],
        **{name: f"coalesce(sum({name}), 0)" for name in line_counts.columns},
    ).first()
    if totals.loadable + totals.rejected + totals.blank != totals.received:
        raise RuntimeError(f"The lines do not add up: {totals.asDict()}")
    return quarantine.drop("raw_line")


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each numeric and date field that are cast to null or rejected for overflow.

    ``recoverable`` counts the lost dates that would parse if the format ``MM/dd/yyyy`` were added.
    """
    values = (
        split_records(_read_known_dataset_lines(spark, data_dir), _MAX_FIELD_COUNT)
        .selectExpr(
            "dataset",
            "texts",
            f"inline({_declared_fields(lambda field: field.parse_as != 'text')})",
        )
        .selectExpr(
            "dataset", "name AS field_name", "type", "get(texts, position) AS text"
        )
    )
    cast_status = f"""CASE
        WHEN text IS NULL THEN NULL
        WHEN type = 'DATE' THEN CASE
            WHEN {parse_date("text")} IS NOT NULL THEN 'kept'
            WHEN {parse_date("text", [SLASHED_DATE_FORMAT])} IS NOT NULL THEN 'recoverable'
            ELSE 'lost'
        END
        WHEN {_fits_type("text", "type")} THEN 'kept'
        ELSE if({is_number("text")}, 'too_large', 'lost')
    END"""
    status_counts = aggregate(
        values, ["dataset", "field_name", f"{cast_status} AS verdict"], texts="count(*)"
    )
    return aggregate(
        status_counts,
        ["dataset", "field_name"],
        present="sum(if(verdict IS NULL, 0, texts))",
        lost="sum(if(verdict IN ('lost', 'recoverable'), texts, 0))",
        recoverable="sum(if(verdict = 'recoverable', texts, 0))",
        too_large="sum(if(verdict = 'too_large', texts, 0))",
    )


def _read_known_dataset_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).lines().filter(is_in("dataset", DATASETS))


def _declared_fields(predicate: Callable[[Field], bool]) -> str:
    """Build an array of each line's dataset fields matching ``predicate``, so one scan covers all ten schemas."""
    when_clauses = []
    for name, dataset in DATASETS.items():
        field_structs = (
            f"struct('{field.name}' AS name, {position} AS position, '{field.exact_type}' AS type, "
            f"{field.size or 0} AS size)"
            for position, field in enumerate(dataset.fields)
            if predicate(field)
        )
        when_clauses.append(f"WHEN '{name}' THEN array({', '.join(field_structs)})")
    return f"CASE dataset {' '.join(when_clauses)} END"


def _fits_type(text: str, type_name: str) -> str:
    """Check whether ``text`` is a number that fits the type named by ``type_name``."""
    fields = (field for dataset in DATASETS.values() for field in dataset.fields)
    numeric_types = {field.exact_type for field in fields if field.parse_as == "number"}
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {parse_number(text, name)} IS NOT NULL"
        for name in sorted(numeric_types)
    )
    return f"CASE {type_name} {when_clauses} END"


def _overflows_type(text: str, type_name: str) -> str:
    return f"NOT {_fits_type(text, type_name)} AND {is_number(text)}"
