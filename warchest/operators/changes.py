"""Change detection, deduplication and versioning for successive full snapshots of a keyed file.

Records are first deduplicated per key and snapshot using an aggregation with map-side combine. A window partition
therefore has at most one row per snapshot, no matter how many duplicates its key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from warchest.functions.fingerprints import fingerprint
from warchest.operators.joins import balanced_join
from warchest.operators.rows import aggregate, filter_without_pushdown


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: str
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key.

    ``measures`` are aggregated over all rows of the key and replace columns of the same name.
    """
    value_columns = [
        column for column in df.columns if column not in {*keys, *measures}
    ]
    latest_expr = (
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order)}))"
    )
    return aggregate(df, keys, last=latest_expr, **measures).select(
        *keys, "last.*", *measures
    )


def versions(
    records_df: DataFrame,
    calendar_df: DataFrame,
    key: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history with one row per cycle, key and run of consecutive snapshots with unchanged values.

    ``calendar_df`` maps each ``cycle_year`` and ``run_date`` to its ``next_run_date``, including empty snapshots.
    Duplicate keys within a snapshot resolve to the greatest ``line_id``. ``valid_to`` is the date of the first snapshot
    that no longer contains the version, or null for the current version.
    """
    keyed_df = records_df.filter(f"{key} IS NOT NULL").select(
        "cycle_year", key, "run_date", "line_id", *value_columns
    )
    daily_df = latest_per_key(
        keyed_df, ["cycle_year", key, "run_date"], ["line_id"]
    ).join(calendar_df, ["cycle_year", "run_date"])
    window = f"OVER (PARTITION BY cycle_year, {key} ORDER BY run_date)"
    value_struct = f"struct({', '.join(value_columns)})"
    is_unchanged = f"lag(next_run_date) {window} <=> run_date AND lag({value_struct}) {window} <=> {value_struct}"
    return (
        daily_df.selectExpr("*", f"{is_unchanged} AS continues")
        .selectExpr(
            "*",
            f"max(if(continues, NULL, run_date)) {window} AS valid_from",
            f"lead(continues, 1, false) {window} AS goes_on",
        )
        .filter("NOT goes_on")
        .selectExpr(
            "cycle_year", key, "valid_from", "next_run_date AS valid_to", *value_columns
        )
    )


def detect_changes(history_df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Derive ``added``, ``changed`` and ``removed`` events from the output of ``versions``.

    ``old_value`` and ``new_value`` hold ``value_column`` before and after the snapshot of ``run_date``.
    """
    window = f"OVER (PARTITION BY cycle_year, {key} ORDER BY valid_from)"
    flagged_df = history_df.selectExpr(
        "*",
        f"lag(valid_to) {window} <=> valid_from AS replaces",
        f"lag({value_column}) {window} AS earlier_value",
        f"lead(valid_from) {window} <=> valid_to AS stays",
    )
    events_expr = f"""stack(2,
        valid_from, if(replaces, 'changed', 'added'), if(replaces, earlier_value, NULL), {value_column},
        if(stays, NULL, valid_to), 'removed', {value_column}, NULL
    ) AS (run_date, change_type, old_value, new_value)"""
    return flagged_df.selectExpr("cycle_year", key, events_expr).filter(
        "run_date IS NOT NULL"
    )


def deduplicate_filings(
    transactions_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Drop exact duplicates and rows superseded by a later report with the same ``tran_id``.

    The result has the transaction key, ``file_num``, the requested ``columns`` and ``versions``, the number of distinct
    rows filed for the transaction. Rows without a committee or ``tran_id`` are never superseded. The remaining columns
    are shuffled as a fingerprint, only amended transactions are joined back, and no window has to buffer all versions
    of a transaction.
    """
    keys = ["cmte_id", "tran_id", "cycle_year"]
    output_columns = list(dict.fromkeys([*keys, "file_num", *columns]))
    fingerprint_expr = fingerprint(
        column for column in transactions_df.columns if column not in output_columns
    )
    distinct_df = transactions_df.selectExpr(
        *output_columns, f"{fingerprint_expr} AS the_rest"
    ).distinct()
    version_count_expr = "count_if(cmte_id IS NOT NULL AND tran_id IS NOT NULL)"
    amended_df = aggregate(
        distinct_df, keys, versions=version_count_expr, last_report="max(file_num)"
    ).filter("versions > 1")
    flagged_df = balanced_join(distinct_df, amended_df, keys, "left", nulls_match=True)
    is_current = "versions IS NULL OR file_num <=> last_report"
    return filter_without_pushdown(
        flagged_df, is_current, [*output_columns, "coalesce(versions, 1) AS versions"]
    )
