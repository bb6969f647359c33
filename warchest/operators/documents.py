"""Parse HTML tables and delimited text into rows from whole documents stored in a ``body`` column.

Both formats are split with regular expressions in the JVM and numbered by array index, so no shuffle is needed.
Repeated groups use possessive quantifiers to avoid a Java stack overflow on long documents.
"""

from __future__ import annotations

import html
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, get, regexp_replace, trim

from warchest.functions.literals import literal, null_if_in

_TAG_REST = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+>"""
_HIDDEN_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?</\1\s*>"
_TABLE_ROW = rf"(?is)<tr(?=[\s/>]){_TAG_REST}(.*?)(?=</?tr[\s/>]|\z)"
_DATA_CELL = rf"(?is)<td(?=[\s/>]){_TAG_REST}(.*?)(?=</?t[dh][\s/>]|\z)"
_TAG = rf"</?[A-Za-z]{_TAG_REST}"
_SKIP_FIRST_SLICE_ARGS = "2, 2147483640"


def parse_html_table_rows(
    pages_df: DataFrame, cell_indices: Mapping[str, int]
) -> DataFrame:
    """Return one row per ``tr`` after each page's first, with the text of the ``td`` cells in ``cell_indices``.

    ``pos`` is the 1-based position among rows that have all requested cells. It is null for incomplete rows, which can
    be inspected using ``row_no`` and ``cell_count``. Comments and tags are removed, entities are decoded and whitespace
    is collapsed.
    """
    passthrough_columns = [column for column in pages_df.columns if column != "body"]
    rows_expr = f"regexp_extract_all(regexp_replace(body, {literal(_HIDDEN_MARKUP)}, ''), {literal(_TABLE_ROW)})"
    parsed_expr = f"""transform(slice({rows_expr}, {_SKIP_FIRST_SLICE_ARGS}), (markup, number) ->
        named_struct('row_no', number + 2, 'cells', regexp_extract_all(markup, {literal(_DATA_CELL)})))"""
    is_complete = f"size(tr.cells) > {max(cell_indices.values())}"
    complete_first_expr = f"concat(filter(parsed, tr -> {is_complete}), filter(parsed, tr -> NOT {is_complete}))"
    return (
        pages_df.selectExpr(*passthrough_columns, f"{parsed_expr} AS parsed")
        .selectExpr(
            *passthrough_columns, f"posexplode({complete_first_expr}) AS (place, tr)"
        )
        .select(
            *passthrough_columns,
            expr(f"if({is_complete}, place + 1, NULL) AS pos"),
            "tr.row_no",
            expr("size(tr.cells) AS cell_count"),
            *(
                _extract_visible_text(get("tr.cells", index)).alias(name)
                for name, index in cell_indices.items()
            ),
        )
    )


def parse_delimited_records(
    files_df: DataFrame,
    delimiter: str,
    fields: Sequence[str],
    null_tokens: Sequence[str],
) -> DataFrame:
    """Return one row per record with a 1-based ``pos`` and its leading ``fields``, skipping the header and empty lines.

    Records end with LF or CRLF. A field that starts with a double quote may contain delimiters, line breaks and doubled
    quotes. Values are not trimmed. Missing fields and values in ``null_tokens`` become null.
    """
    passthrough_columns = [column for column in files_df.columns if column != "body"]
    quoted_text_pattern = r'(?:[^"]++|"")*+'
    field_pattern = (
        rf'(?:"{quoted_text_pattern}"?+)?+(?:[^{delimiter}\r\n]++|\r(?!\n))*+'
    )
    record_pattern = rf"({field_pattern}(?:[{delimiter}]{field_pattern})*+)(?:\r?\n|\z)"
    records_expr = f"slice(array_remove(regexp_extract_all(body, {literal(record_pattern)}), ''), {_SKIP_FIRST_SLICE_ARGS})"

    quoted_pattern = literal(rf'(?s)\A"({quoted_text_pattern})"?+(.*)')
    unquote_expr = f"""concat(replace(regexp_extract(text, {quoted_pattern}, 1), '""', '"'), regexp_extract(text, {quoted_pattern}, 2))"""
    raw_fields_expr = (
        f"regexp_extract_all(record, {literal(f'({field_pattern})[{delimiter}]?')})"
    )
    values_expr = f"""transform({raw_fields_expr}, text -> if(startswith(text, '"'), {unquote_expr}, text))"""
    return (
        files_df.selectExpr(
            *passthrough_columns, f"posexplode({records_expr}) AS (place, record)"
        )
        .selectExpr(*passthrough_columns, "place + 1 AS pos", f"{values_expr} AS texts")
        .selectExpr(
            *passthrough_columns,
            "pos",
            *(
                f"{null_if_in(f'get(texts, {index})', null_tokens)} AS {name}"
                for index, name in enumerate(fields)
            ),
        )
    )


def _extract_visible_text(markup: Column) -> Column:
    # Spark has no built-in function to decode the 2,000 named HTML entities, so this step uses a Python Arrow UDF.
    def unescape(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and html.unescape(text) for text in texts.to_pylist()], pa.string()
        )

    decoded = arrow_udf(unescape, "string")(regexp_replace(markup, _TAG, ""))
    return trim(regexp_replace(decoded, r"(?U)\s+", " "))
