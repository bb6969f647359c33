"""Individual contributions by time and dimension: exact totals, plus sketches to avoid shuffling every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from warchest.analytics.donors import DONOR_KEY, filter_identified_donors
from warchest.codes import STATES
from warchest.functions.literals import is_in
from warchest.functions.money import cast_total, total
from warchest.operators.rows import aggregate
from warchest.plans.models import ModelCatalog
from warchest.sources.inputs import open_tables

# 2^14 registers give a standard error under 1%; small sets stay nearly exact and take only a few bytes.
HLL_LOG_REGISTERS = 14
# Bounds the percentile rank error to 0.1% of the group's row count.
QUANTILE_ACCURACY = 1000
# Tracking this many employers bounds the count error to 0.03% of the row count.
MAX_TRACKED_EMPLOYERS = 10_000
MIN_EMPLOYER_SHARE = 0.0015
# Number of scan tasks whose employer sketches are merged by one task before the final merge.
SKETCH_FAN_IN = 512


def contribution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of counts and totals by cycle, donor state and transaction type; null means all values.

    Pre-aggregating to the finest grain keeps the cube from expanding every contribution row eightfold.
    """
    contributions_df = ModelCatalog.open(spark, data_dir, None, per_cycle=True)[
        "stg_individual_contributions"
    ]
    dimensions = ["cycle_year", "state", "transaction_type"]
    valid_state_df = contributions_df.filter(is_in("state", STATES))
    base_totals_df = aggregate(
        valid_state_df, dimensions, row_count="count(*)", total=total("transaction_amt")
    )
    return base_totals_df.cube(*dimensions).agg(
        expr("sum(row_count) AS row_count"), expr(f"{total('total')} AS total")
    )


def cumulative_fundraising(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, trailing 30-day and cycle-to-date individual contribution totals per committee.

    The windows run over daily totals, so even the busiest committee's partition has at most one row per date.
    """
    group_cols = ["cycle_year", "cmte_id", "transaction_dt"]
    contributions_df = _read_contributions(spark, data_dir).filter(
        " AND ".join(
            f"{column} IS NOT NULL" for column in [*group_cols, "transaction_amt"]
        )
    )
    window_spec = "PARTITION BY cycle_year, cmte_id ORDER BY unix_date(transaction_dt)"
    return aggregate(
        contributions_df, group_cols, day_total=total("transaction_amt")
    ).selectExpr(
        "*",
        f"{cast_total(f'sum(day_total) OVER ({window_spec} RANGE 29 PRECEDING)')} AS trailing_total",
        f"{cast_total(f'sum(day_total) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)')} AS running_total",
    )


def approx_distinct_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each committee's distinct donor count per cycle and across all cycles (null ``cycle_year``).

    HyperLogLog sketches are built once per cycle and then merged, so donor rows are read once and never shuffled.
    """
    contributions_df = filter_identified_donors(
        _read_contributions(spark, data_dir)
    ).filter("cmte_id IS NOT NULL")
    sketch_expr = f"hll_sketch_agg({DONOR_KEY}, {HLL_LOG_REGISTERS})"
    cycle_sketches_df = aggregate(
        contributions_df,
        ["cmte_id", "cycle_year"],
        row_count="count(*)",
        sketch=sketch_expr,
    )
    return aggregate(
        cycle_sketches_df.selectExpr(
            "cmte_id",
            "explode(array(cycle_year, NULL)) AS cycle_year",
            "row_count",
            "sketch",
        ),
        ["cmte_id", "cycle_year"],
        row_count="sum(row_count)",
        donors="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def approx_gift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 contribution amounts per committee and cycle. Each is an observed amount."""
    contributions_df = _read_contributions(spark, data_dir).filter(
        "cmte_id IS NOT NULL AND transaction_amt IS NOT NULL"
    )
    quantiles_expr = f"percentile_approx(transaction_amt, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return aggregate(
        contributions_df, ["cycle_year", "cmte_id"], gifts="count(*)", p=quantiles_expr
    ).selectExpr(
        "cycle_year", "cmte_id", "gifts", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )


def approx_frequent_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employers with about 0.15% or more of a cycle's non-null employer values: all above 0.2%, none below 0.1%.

    Each task emits one frequent-items sketch per cycle, regardless of employer cardinality.
    """
    with_employer_df = _read_contributions(spark, data_dir).filter(
        "employer IS NOT NULL"
    )
    shard_sketches_df = aggregate(
        with_employer_df.selectExpr(
            "cycle_year",
            "employer",
            f"spark_partition_id() DIV {SKETCH_FAN_IN} AS shard",
        ),
        ["cycle_year", "shard"],
        shard_rows="count(*)",
        sketch=f"approx_top_k_accumulate(employer, {MAX_TRACKED_EMPLOYERS})",
    )
    merge_expr = f"approx_top_k_combine(sketch, {MAX_TRACKED_EMPLOYERS})"
    return (
        aggregate(
            shard_sketches_df,
            ["cycle_year"],
            cycle_rows="sum(shard_rows)",
            sketch=merge_expr,
        )
        .selectExpr(
            "cycle_year",
            "inline(approx_top_k_estimate(sketch, 1000)) AS (employer, gifts)",
            "cycle_rows",
        )
        .filter(f"gifts >= {MIN_EMPLOYER_SHARE} * cycle_rows")
    )


def _read_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).dataset("individual_contributions")
