"""DuckDB reference queries for the mart quality checks. Tests compare the Spark results against them."""

from __future__ import annotations

from warchest.plans.models_sql import CANDIDATE_TOTALS, CATEGORY_TOTALS

MART_CHECK_FAILURES = f"""
WITH totals AS ({CANDIDATE_TOTALS}), categories AS ({CATEGORY_TOTALS}),
shared_names AS (SELECT cand_name FROM totals GROUP BY ALL HAVING count(*) > 1),
register AS (SELECT cand_name FROM candidate_master WHERE cycle_year = 2024)
SELECT 'agg_oper_exp_categories' AS table_name, * FROM (
    SELECT 'category' AS column_name, 'not_null' AS check_name, count(*) - count(category) AS failures FROM categories
    UNION ALL SELECT 'transaction_amt', 'not_null', count(*) - count(transaction_amt) FROM categories
)
UNION ALL
SELECT 'agg_indiv_contr_by_cand', * FROM (
    SELECT 'cand_name', 'not_null', count(*) - count(cand_name) FROM totals
    UNION ALL SELECT 'party', 'not_null', count(*) - count(party) FROM totals
    UNION ALL SELECT 'total_contributions', 'not_null', count(*) - count(total_contributions) FROM totals
    UNION ALL SELECT 'cand_name', 'unique', count(cand_name) FROM shared_names
    UNION ALL SELECT 'cand_name', 'duplicates', count(*) FROM shared_names
    UNION ALL SELECT 'cand_office', 'accepted_values', count(DISTINCT cand_office) FROM totals
              WHERE cand_office NOT IN ('House', 'Senate', 'President')
    UNION ALL SELECT 'cand_name', 'valid_candidates', count(cand_name) FROM totals
              WHERE cand_name NOT IN (FROM register)
    UNION ALL SELECT 'total_contributions', 'nonnegative', count(*) FILTER (total_contributions < 0) FROM totals
)
"""

CANDIDATE_PROBLEMS = f"""
WITH totals AS ({CANDIDATE_TOTALS})
SELECT 'null_name' AS problem, * FROM totals WHERE cand_name IS NULL
UNION ALL SELECT 'duplicate_name', * FROM totals QUALIFY count(cand_name) OVER (PARTITION BY cand_name) > 1
UNION ALL SELECT 'null_total', * FROM totals WHERE total_contributions IS NULL
UNION ALL SELECT 'negative_total', * FROM totals WHERE total_contributions < 0
"""
