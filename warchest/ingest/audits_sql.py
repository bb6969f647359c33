"""DuckDB reference queries for the line audits, used by the tests to validate the Spark jobs."""

from __future__ import annotations

from warchest.datasets import DATASETS, Field
from warchest.ingest.downloads_sql import (
    CLEANED_LINES,
    PARSED_LINES,
    SPLIT_LINES,
    cast_field,
    is_valid_number,
)

LINE_SHAPES = f"""
SELECT line_id, dataset, cleaned, encode(valid) <> raw_line AS repaired,
       if(trim(cleaned, ' ') = '', 0, len(string_split(cleaned, '|')))::INTEGER AS field_count,
       if(field_count = 0, 'blank', ['short', 'full', 'long'][sign(field_count - declared) + 2]) AS shape
FROM ({CLEANED_LINES})
JOIN (VALUES {", ".join(f"('{name}', {len(dataset.fields)})" for name, dataset in DATASETS.items())})
     layouts(dataset, declared) USING (dataset)
"""

REJECTED_RECORDS = f"""
SELECT line_id, dataset, cycle_year, run_date, faults[1][1] AS field_name, faults[1][2] AS field_text,
       faults[1][3] AS reason, len(faults)::INTEGER AS bad_fields
FROM ({PARSED_LINES}) WHERE len(faults) > 0
"""


def _cast_losses_sql(dataset_name: str, position: int, field: Field) -> str:
    cast_is_null = f"{cast_field('t', field)} IS NULL"
    if field.parse_as == "date":
        is_slashed_date = r"t SIMILAR TO '\d\d/\d\d/\d{4}' AND t NOT LIKE '%0000' AND try_strptime(t, '%m/%d/%Y') IS NOT NULL"
        lost = cast_is_null
        recoverable = is_slashed_date
        too_large = "false"
    else:
        lost = f"NOT {is_valid_number('t')}"
        recoverable = "false"
        too_large = f"{is_valid_number('t')} AND {cast_is_null}"
    return f"""
    SELECT dataset, '{field.name}' AS field_name, count(t) AS present, count(t) FILTER ({lost}) AS lost,
           count(t) FILTER ({recoverable}) AS recoverable, count(t) FILTER ({too_large}) AS too_large
    FROM (SELECT dataset, nullif(f[{position}], '') AS t FROM split_lines WHERE dataset = '{dataset_name}') GROUP BY dataset
    """


CAST_LOSSES = f"WITH split_lines AS ({SPLIT_LINES}) " + " UNION ALL ".join(
    _cast_losses_sql(name, position, field)
    for name, dataset in DATASETS.items()
    for position, field in enumerate(dataset.fields, 1)
    if field.parse_as != "text"
)
