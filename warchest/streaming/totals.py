"""Streaming aggregations that update running totals as filings arrive.

Filings can arrive a year late or with mistyped dates, so these streams use no watermark and never drop late rows.
Each micro-batch is aggregated independently and merged into the stored totals, so the streams are stateless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warchest.codes import (
    DEFAULT_CYCLES,
    OPPOSE_TRANSACTION_TYPES,
    SUPPORT_TRANSACTION_TYPES,
    STATES,
)
from warchest.functions.dates import week_start
from warchest.functions.literals import is_in
from warchest.functions.money import TOTAL_TYPE, total_or_zero, total
from warchest.operators.lookups import Codebooks
from warchest.operators.rows import aggregate
from warchest.plans import marts
from warchest.plans.models import Cycles, ModelCatalog
from warchest.sources.inputs import open_tables
from warchest.sources.warehouse import Warehouse
from warchest.streaming.replay import DEFAULT_NUM_BATCHES, Sink, replay
from warchest.streaming.running_totals import RunningTotals

_GIFTS = "individual_contributions"
_MONEY = "committee_contributions"
# Read schemas for the two datasets, limited to the columns the streams use.
_CONTRIBUTION_SCHEMA = "cmte_id STRING, rpt_tp STRING, transaction_tp STRING, state STRING, transaction_amt DECIMAL(14,2), cycle_year INT"
_CANDIDATE_TRANSACTION_SCHEMA = "cand_id STRING, transaction_tp STRING, transaction_dt DATE, transaction_amt DECIMAL(14,2)"


def stream_state_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream the count and sum of individual contributions per cycle and state to ``<output>/live/state_totals``."""
    warehouse = Warehouse(spark, output)
    tables = open_tables(spark, data_dir)
    sink = state_totals(Codebooks(tables.codebook_entries()), warehouse)
    replay(
        tables.location(_GIFTS),
        _CONTRIBUTION_SCHEMA,
        sink,
        warehouse,
        "state_totals",
        deliveries,
    )
    return live_state_totals(warehouse).read()


def stream_candidate_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    cycles: Cycles = DEFAULT_CYCLES,
    deliveries: int = DEFAULT_NUM_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream individual contributions into ``<output>/live/candidate_totals``, a live copy of the candidate mart."""
    warehouse = Warehouse(spark, output)
    tables = open_tables(spark, data_dir)
    sink = candidate_totals(ModelCatalog(tables, cycles), warehouse)
    replay(
        tables.location(_GIFTS),
        _CONTRIBUTION_SCHEMA,
        sink,
        warehouse,
        "candidate_totals",
        deliveries,
    )
    return live_candidate_totals(warehouse).read()


def stream_weekly_outside_spending(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream outside spending into ``<output>/live/weekly_outside_spending``, by candidate and transaction week."""
    warehouse = Warehouse(spark, output)
    tables = open_tables(spark, data_dir)
    sink = weekly_outside_spending(warehouse)
    replay(
        tables.location(_MONEY),
        _CANDIDATE_TRANSACTION_SCHEMA,
        sink,
        warehouse,
        "outside_spending",
        deliveries,
    )
    return live_outside_spending(warehouse).read()


def state_totals(codebooks: Codebooks, warehouse: Warehouse) -> Sink:
    """Return a sink that aggregates individual contributions into ``live_state_totals``."""
    totals = live_state_totals(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        filtered_df = codebooks.decode(batch_df, "rpt_tp", "transaction_tp").filter(
            is_in("state", STATES)
        )
        keys = ["cycle_year", "state"]
        totals.add(
            aggregate(
                filtered_df,
                keys,
                row_count="count(*)",
                sum_indiv_contr=total("transaction_amt"),
            ),
            batch_id,
        )

    return process_batch


def candidate_totals(models: ModelCatalog, warehouse: Warehouse) -> Sink:
    """Return a sink that computes the candidate mart per micro-batch and merges it into ``live_candidate_totals``.

    Each batch is pre-aggregated by committee before joining the linkage table. A join in the streaming query could
    not pre-aggregate high-volume committees this way.
    """
    totals = live_candidate_totals(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = models.codebooks.decode(
            models.in_cycles(batch_df), "rpt_tp", "transaction_tp"
        )
        totals.add(
            marts.candidate_totals(
                decoded_df, models["cand_comm_linkage"], models["stg_candidates"]
            ),
            batch_id,
        )

    return process_batch


def weekly_outside_spending(warehouse: Warehouse) -> Sink:
    """Return a sink that aggregates committee spending for and against candidates into ``live_outside_spending``."""
    totals = live_outside_spending(warehouse)
    is_outside_spending = is_in(
        "transaction_tp", SUPPORT_TRANSACTION_TYPES + OPPOSE_TRANSACTION_TYPES
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        weekly_df = aggregate(
            batch_df.filter(
                f"cand_id IS NOT NULL AND transaction_dt IS NOT NULL AND {is_outside_spending}"
            ),
            ["cand_id", f"{week_start('transaction_dt')} AS week_start"],
            row_count="count(*)",
            spent_for=total_or_zero(
                total(
                    "transaction_amt",
                    where=is_in("transaction_tp", SUPPORT_TRANSACTION_TYPES),
                )
            ),
            spent_against=total_or_zero(
                total(
                    "transaction_amt",
                    where=is_in("transaction_tp", OPPOSE_TRANSACTION_TYPES),
                )
            ),
        )
        totals.add(weekly_df, batch_id)

    return process_batch


def live_state_totals(warehouse: Warehouse) -> RunningTotals:
    measure_schema = f"row_count BIGINT, sum_indiv_contr {TOTAL_TYPE}"
    return RunningTotals(
        warehouse, "live/state_totals", "cycle_year INT, state STRING", measure_schema
    )


def live_candidate_totals(warehouse: Warehouse) -> RunningTotals:
    key_schema = ", ".join(f"{column} STRING" for column in marts.CANDIDATE_KEY)
    return RunningTotals(
        warehouse,
        "live/candidate_totals",
        key_schema,
        f"total_contributions {TOTAL_TYPE}",
    )


def live_outside_spending(warehouse: Warehouse) -> RunningTotals:
    measure_schema = (
        f"row_count BIGINT, spent_for {TOTAL_TYPE}, spent_against {TOTAL_TYPE}"
    )
    return RunningTotals(
        warehouse,
        "live/weekly_outside_spending",
        "cand_id STRING, week_start DATE",
        measure_schema,
    )
