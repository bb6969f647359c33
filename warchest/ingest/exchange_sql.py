"""DuckDB reference queries used to test loading by column name and the delimited export/import round trip."""

from __future__ import annotations

from warchest.datasets import DATASETS

_TARGET = DATASETS["committee_contributions"]
_FITS_TARGET_SCHEMA = " AND ".join(
    f"coalesce(length({field.name}), 0) <= {field.size}"
    for field in _TARGET.fields
    if field.parse_as == "text"
)
_REIMPORTED_COLUMNS = ", ".join(
    (
        f"CASE WHEN {field.name} NOT IN ('', 'NULL', 'null') THEN {field.name} END AS {field.name}"
        if field.parse_as == "text"
        else field.name
    )
    for field in DATASETS["operating_expenditures"].fields
)

ROWS_MATCHED_BY_NAME = f"""
SELECT source_table, {", ".join(_TARGET.columns)}, cycle_year
FROM (SELECT 'committee_contributions' AS source_table, * FROM committee_contributions
      UNION ALL BY NAME SELECT 'committee_transactions' AS source_table, * FROM committee_transactions
      UNION ALL BY NAME SELECT 'operating_expenditures' AS source_table, * FROM operating_expenditures)
WHERE {_FITS_TARGET_SCHEMA}
"""

REIMPORTED_EXPENDITURES = (
    f"SELECT {_REIMPORTED_COLUMNS}, cycle_year FROM operating_expenditures"
)
