"""Parse raw pipe-delimited lines into typed records in one pass, using built-in expressions and no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from warchest.datasets import Dataset
from warchest.functions.casts import DATE_FORMAT, exceeds_size, parse_field
from warchest.functions.literals import literal
from warchest.functions.text import clean_line, is_nonblank_line
from warchest.operators.rows import filter_without_pushdown

REJECTION_TYPE = "STRUCT<field_name: STRING, field_text: STRING, reason: STRING, bad_fields: INT, raw_line: BINARY>"


def split_fields(raw_line: str, field_count: int) -> str:
    """Build a SQL expression that cleans a line, splits it on pipes and converts empty fields to null.

    Anything after the first ``field_count`` fields is left unsplit in one trailing element.
    """
    split_expr = rf"split({clean_line(raw_line)}, r'\|', {field_count + 1})"
    # One lambda instead of a check per field keeps the generated code for wide schemas small enough for the JIT.
    return f"transform({split_expr}, piece -> if(piece = '', NULL, piece))"


def split_records(lines: DataFrame, field_count: int) -> DataFrame:
    """Drop rows with a blank ``raw_line`` and add the result of ``split_fields`` as ``texts``."""
    return lines.filter(is_nonblank_line("raw_line")).selectExpr(
        "*", f"{split_fields('raw_line', field_count)} AS texts"
    )


def parse_records(
    lines: DataFrame, dataset: Dataset, extra_date_formats: Sequence[str] = ()
) -> DataFrame:
    """Replace ``raw_line`` with the typed fields of ``dataset`` and a ``rejection``; other columns pass through.

    Blank lines are skipped. Missing or empty fields and malformed numbers or dates become null, and extra fields
    are ignored. ``rejection`` is null unless a value exceeds its declared width or precision; it then holds details
    of the first invalid field, the number of invalid fields and the line's original bytes.
    """
    passthrough_cols = [column for column in lines.columns if column != "raw_line"]
    date_formats = (DATE_FORMAT, *extra_date_formats)
    field_exprs, size_checks = [], []
    for position, field in enumerate(dataset.fields):
        text_expr = f"get(texts, {position})"
        field_exprs.append(
            f"{parse_field(text_expr, field, date_formats)} AS {field.column}"
        )
        size_checks.append(
            f"if({exceeds_size(text_expr, field.column, field)}, '{position}', NULL)"
        )
    return (
        split_records(lines, len(dataset.fields))
        .selectExpr("*", *field_exprs)
        .selectExpr(
            "*", f"concat_ws(' ', {', '.join(size_checks) or 'NULL'}) AS faults"
        )
        .selectExpr(
            *passthrough_cols,
            *(field.column for field in dataset.fields),
            f"{_rejection_expr(dataset)} AS rejection",
        )
    )


def parse_valid_records(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse ``lines`` with ``parse_records`` and drop the records that a load would reject."""
    records = parse_records(lines, dataset)
    return filter_without_pushdown(
        records,
        "rejection IS NULL",
        [column for column in records.columns if column != "rejection"],
    )


def _rejection_expr(dataset: Dataset) -> str:
    first_invalid_index = "CAST(substring_index(faults, ' ', 1) AS INT)"
    field_names = ", ".join(literal(field.name) for field in dataset.fields)
    reasons = ", ".join(
        "'width'" if field.parse_as == "text" else "'precision'"
        for field in dataset.fields
    )
    return f"""CASE WHEN faults != '' THEN named_struct(
        'field_name', get(array({field_names}), {first_invalid_index}),
        'field_text', get(texts, {first_invalid_index}),
        'reason', get(array({reasons}), {first_invalid_index}),
        'bad_fields', size(split(faults, ' ')),
        'raw_line', CAST(raw_line AS BINARY)
    ) END"""
