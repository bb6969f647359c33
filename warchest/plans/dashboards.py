"""Jobs that query a single dashboard card, or refresh or serve all cards.

A card reads its stored mart if ``data_dir`` is a warehouse that has it for the same cycles, and the raw tables
otherwise. The committee contribution cards take a ``candidates`` filter: exact candidate names, or None for all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from warchest.codes import DEFAULT_CYCLES
from warchest.functions.money import cast_total, mean_rounded_to_cents
from warchest.operators.rows import aggregate, control_totals, union_all
from warchest.plans.build import build_marts
from warchest.plans.cards import CARDS, DASHBOARDS, Selection, filter_by_selection
from warchest.plans.models import MODELS, TABLE, Cycles, ModelCatalog
from warchest.plans.publish import write_mart, read_mart
from warchest.runs import run_concurrently
from warchest.sources.warehouse import Warehouse

SERVED_CYCLES = (2020, 2022, 2024)
MART_CARDS = [
    name for name, card in CARDS.items() if MODELS[card.model].materialized == TABLE
]

_MEAN_CARD = "avg_indiv_contr_tot_among_cand"
_NUM_LABEL_COLUMNS = 4


def plan_card(
    models: ModelCatalog, name: str, candidates: Selection = None
) -> DataFrame:
    """Build the query plan for card ``name``. ``candidates`` filters the candidate master before any joins."""
    card = CARDS[name]
    if candidates is not None:
        models = models.reading(
            "candidate_master",
            filter_by_selection(models["candidate_master"], "cand_name", candidates),
        )
    return card.compute(models.at_grain(card.model, card.grain))


def query_stored_card(
    spark: SparkSession,
    data_dir: str,
    *,
    card: str,
    cycles: Cycles = DEFAULT_CYCLES,
    candidates: Selection = None,
) -> DataFrame:
    """Compute ``card`` from the mart stored for exactly these ``cycles``, raising ValueError if there is none.

    Nothing else is read and nothing is rebuilt, so the result changes only when that mart is republished.
    """
    mart = (
        read_mart(Warehouse(spark, data_dir), CARDS[card].model, cycles)
        if card in MART_CARDS
        else None
    )
    if mart is None:
        raise ValueError(
            f"{data_dir} has no mart of the cycles {cycles} that answers {card}"
        )
    return _compute_card_from_mart(mart, card, candidates)


def cards_from_stored_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    cycles: Sequence[int] = SERVED_CYCLES,
    output: str | None = None,
) -> DataFrame:
    """Publish the six marts separately for each cycle, then compute its sixteen cards from those marts only.

    All cards share one schema: string columns map to ``label_1`` through ``label_4``, the numeric column to ``amount``.
    """
    warehouse = Warehouse(spark, output)
    cycles = sorted(set(cycles))
    mart_names = [name for name, model in MODELS.items() if model.materialized == TABLE]

    def publish_and_query(cycle: int) -> DataFrame:
        models = ModelCatalog.open(spark, data_dir, [cycle])
        stored_marts = {
            mart_name: write_mart(models, mart_name, warehouse)
            for mart_name in mart_names
        }
        cards_df = union_all(
            _card_in_common_schema(stored_marts[CARDS[name].model], name)
            for name in MART_CARDS
        )
        return cards_df.selectExpr(f"{int(cycle)} AS cycle_year", "*")

    return union_all(run_concurrently(spark, publish_and_query, cycles))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cycles: Cycles = DEFAULT_CYCLES,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the marts once, overwrite all seventeen stored cards, and return each card's row count and total.

    A single build keeps the cards consistent. They are written to ``<output>/dashboards/<dashboard>/<card>``.
    """
    warehouse = Warehouse(spark, output)
    models = ModelCatalog.open(spark, data_dir, cycles)
    build_marts(models, warehouse, [card.model for card in CARDS.values()])

    def refresh_card(card_key: tuple[str, str]) -> tuple[DataFrame, str | None]:
        name, dashboard = card_key
        card = CARDS[name]
        stored_df = warehouse.publish(
            card.compute(models[card.model]), f"dashboards/{dashboard}/{name}"
        )
        return stored_df, _find_amount_column(stored_df)

    card_keys = [
        (name, dashboard) for dashboard, cards in DASHBOARDS.items() for name in cards
    ]
    stored_cards = dict(
        zip(card_keys, run_concurrently(spark, refresh_card, card_keys))
    )
    return control_totals(
        spark, stored_cards, ["card", "dashboard"], "DECIMAL(38,12)"
    ).selectExpr("card", "dashboard", "row_count", "CAST(amount AS DOUBLE) AS amount")


def avg_indiv_contr_tot_among_cand(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Return the mean individual contribution total among candidates with any contributions."""
    return _query_card(spark, data_dir, cycles, "avg_indiv_contr_tot_among_cand")


def median_indiv_contr_tot_among_cand(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Return the median individual contribution total among candidates, without interpolation."""
    return _query_card(spark, data_dir, cycles, "median_indiv_contr_tot_among_cand")


def indiv_contr_by_cand_table(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Return the top 100 candidates by total individual contributions, with office, state and party."""
    return _query_card(spark, data_dir, cycles, "indiv_contr_by_cand_table")


def indiv_contr_by_office(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Return total individual contributions by candidate office."""
    return _query_card(spark, data_dir, cycles, "indiv_contr_by_office")


def indiv_contr_by_party(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Return total individual contributions by candidate party."""
    return _query_card(spark, data_dir, cycles, "indiv_contr_by_party")


def indiv_contr_by_state(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Return total individual contributions by donor state from the state mart, for the map card."""
    return _query_card(spark, data_dir, cycles, "indiv_contr_by_state")


def top_ten_donors(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Return the top ten donors by total contributions, grouped by name exactly as filed."""
    return _query_card(spark, data_dir, cycles, "top_ten_donors")


def top_ten_recipients_of_indiv_contr(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Return the top ten candidates by total individual contributions, grouped by name truncated to fit the chart."""
    return _query_card(spark, data_dir, cycles, "top_ten_recipients_of_indiv_contr")


def oper_exp_by_category(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Return total committee operating expenditures by category, excluding ``Other``."""
    return _query_card(spark, data_dir, cycles, "oper_exp_by_category")


def oper_exp_by_entity_table(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Return total candidate operating expenditures by payee and purpose, in descending order."""
    return _query_card(spark, data_dir, cycles, "oper_exp_by_entity_table")


def oper_exp_by_state(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Return total candidate operating expenditures by payee state."""
    return _query_card(spark, data_dir, cycles, "oper_exp_by_state")


def top_ten_oper_exp_by_cand(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Return the top ten candidates by total operating expenditures."""
    return _query_card(spark, data_dir, cycles, "top_ten_oper_exp_by_cand")


def top_ten_oper_exp_by_cmte(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Return the top ten committees by total operating expenditures."""
    return _query_card(spark, data_dir, cycles, "top_ten_oper_exp_by_cmte")


def candidate_name(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Selection = None,
    cycles: Cycles = DEFAULT_CYCLES,
) -> DataFrame:
    """Return the selected candidates found in committee contributions, for that dashboard's heading and filter."""
    return _query_card(spark, data_dir, cycles, "candidate_name", candidates)


def top_contributors(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Selection = None,
    cycles: Cycles = DEFAULT_CYCLES,
) -> DataFrame:
    """Return the top ten committees by amount contributed or spent in support of the selected candidates."""
    return _query_card(spark, data_dir, cycles, "top_contributors", candidates)


def total_comm_contr_to_cand(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Selection = None,
    cycles: Cycles = DEFAULT_CYCLES,
) -> DataFrame:
    """Return total outside spending in favour of each selected candidate."""
    return _query_card(spark, data_dir, cycles, "total_comm_contr_to_cand", candidates)


def total_comm_contr_against_cand(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Selection = None,
    cycles: Cycles = DEFAULT_CYCLES,
) -> DataFrame:
    """Return total outside spending against each selected candidate."""
    return _query_card(
        spark, data_dir, cycles, "total_comm_contr_against_cand", candidates
    )


def top_contributors_for_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Selection = None,
    office: str = "P",
    cycles: Cycles = DEFAULT_CYCLES,
) -> DataFrame:
    """Return ``top_contributors`` for the given names, defaulting to the names of all candidates for ``office``."""
    if candidates is None:
        candidate_master = ModelCatalog.open(spark, data_dir, cycles)[
            "candidate_master"
        ]
        candidates = filter_by_selection(
            candidate_master, "cand_office", [office]
        ).select("cand_name")
    return _query_card(spark, data_dir, cycles, "top_contributors", candidates)


def _query_card(
    spark: SparkSession,
    data_dir: str,
    cycles: Cycles,
    name: str,
    candidates: Selection = None,
) -> DataFrame:
    mart = read_mart(Warehouse(spark, data_dir), CARDS[name].model, cycles)
    if mart is None:
        return plan_card(ModelCatalog.open(spark, data_dir, cycles), name, candidates)
    return _compute_card_from_mart(mart, name, candidates)


def _compute_card_from_mart(
    mart: DataFrame, name: str, candidates: Selection
) -> DataFrame:
    if candidates is not None and "cand_recipient" not in mart.columns:
        raise ValueError(f"The card {name} takes no selection of candidates")
    return CARDS[name].compute(filter_by_selection(mart, "cand_recipient", candidates))


def _card_in_common_schema(mart: DataFrame, name: str) -> DataFrame:
    # The card's own mean is a double, which cannot be rounded to cents exactly.
    use_exact_mean = name == _MEAN_CARD
    card_df = (
        aggregate(mart, [], mean=mean_rounded_to_cents("total_contributions"))
        if use_exact_mean
        else CARDS[name].compute(mart)
    )
    string_columns = [column for column, dtype in card_df.dtypes if dtype == "string"]
    label_exprs = (
        f"string({column}) AS label_{i}"
        for i, column in enumerate(
            string_columns + ["NULL"] * (_NUM_LABEL_COLUMNS - len(string_columns)), 1
        )
    )
    return card_df.selectExpr(
        f"'{name}' AS card",
        *label_exprs,
        f"{cast_total(_find_amount_column(card_df) or 'NULL')} AS amount",
    )


def _find_amount_column(df: DataFrame) -> str | None:
    return next(
        (field.name for field in df.schema if isinstance(field.dataType, NumericType)),
        None,
    )
