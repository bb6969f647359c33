"""DuckDB reference queries that the tests use to verify the final output of the record streams."""

from __future__ import annotations

from warchest.datasets import DATASETS
from warchest.ingest.downloads_sql import PARSED_LINES

LINE_OUTCOMES = f"""
SELECT dataset, cycle_year, run_date, count(*) FILTER (len(faults) = 0) AS loaded_rows,
       count(*) FILTER (len(faults) > 0) AS rejected_rows, count(*) FILTER (faults IS NULL) AS skipped_lines,
       (sum(amount) FILTER (len(faults) = 0))::DECIMAL(24,2) AS amount
FROM bulk_lines LEFT JOIN ({PARSED_LINES}) USING (line_id, dataset, cycle_year, run_date)
WHERE dataset IN {tuple(DATASETS)} GROUP BY ALL
"""

DISTINCT_CONTRIBUTIONS = """
SELECT sub_id, cycle_year, cmte_id, tran_id, name, transaction_dt, transaction_amt
FROM (SELECT DISTINCT * FROM individual_contributions)
"""
