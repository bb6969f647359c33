"""Data quality checks for the candidate and category marts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from warchest.codes import DEFAULT_CYCLES, OFFICES
from warchest.functions.literals import is_in
from warchest.operators.joins import balanced_join
from warchest.operators.rows import aggregate, union_all
from warchest.plans.models import Cycles, ModelCatalog
from warchest.sources.files import materialize

CANDIDATE_MART, CATEGORY_MART = CHECKED_MARTS = (
    "agg_indiv_contr_by_cand",
    "agg_oper_exp_categories",
)


def mart_quality_report(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Return failure counts for the ten checks on the candidate and category marts."""
    return mart_checks(ModelCatalog.open(spark, data_dir, cycles))


def mart_check_failures(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """List invalid candidate mart rows for manual review, once per problem."""
    totals = materialize(
        ModelCatalog.open(spark, data_dir, cycles)[CANDIDATE_MART], "candidate-totals"
    )
    return find_candidate_problems(totals)


def mart_checks(
    models: ModelCatalog, marts: Iterable[str] = CHECKED_MARTS
) -> DataFrame:
    """Return one result row per check for the given marts."""
    checks = {
        CANDIDATE_MART: lambda: check_candidate_totals(
            models[CANDIDATE_MART], models["candidate_master"]
        ),
        CATEGORY_MART: lambda: check_category_totals(models[CATEGORY_MART]),
    }
    return union_all(checks[name]() for name in marts)


def check_category_totals(category_totals: DataFrame) -> DataFrame:
    """Count the category mart rows with a null category or amount."""
    checks = {
        (column, "not_null"): f"count_if({column} IS NULL)"
        for column in ("category", "transaction_amt")
    }
    return _count_check_failures(category_totals, CATEGORY_MART, checks)


def check_candidate_totals(
    candidate_totals: DataFrame, candidate_master: DataFrame
) -> DataFrame:
    """Run all eight checks in one pass, aggregating the union of the mart and master table by name to avoid a join.

    ``valid_candidates`` follows SQL ``NOT IN`` semantics: if the candidate master contains a null name, no row fails.
    """
    combined = union_all(
        [
            candidate_totals.selectExpr("*", "true AS in_mart"),
            candidate_master.selectExpr("cand_name", "false AS in_mart"),
        ]
    )
    stats_by_name = aggregate(
        combined,
        ["cand_name"],
        mart_rows="count_if(in_mart)",
        registered="bool_or(NOT in_mart)",
        no_party="count_if(in_mart AND party IS NULL)",
        no_total="count_if(in_mart AND total_contributions IS NULL)",
        negative="count_if(total_contributions < 0)",
        # cand_office has low cardinality (a one-letter code or its label), so the collected sets stay small.
        odd_offices=f"collect_set(cand_office) FILTER (WHERE NOT {is_in('cand_office', OFFICES.values())})",
    )
    unregistered_count_expr = (
        "sum(mart_rows) FILTER (WHERE cand_name IS NOT NULL AND NOT registered)"
    )
    checks = {
        ("cand_name", "not_null"): "sum(mart_rows) FILTER (WHERE cand_name IS NULL)",
        ("party", "not_null"): "sum(no_party)",
        ("total_contributions", "not_null"): "sum(no_total)",
        ("cand_name", "unique"): "count_if(mart_rows > 1 AND cand_name IS NOT NULL)",
        ("cand_name", "duplicates"): "count_if(mart_rows > 1)",
        (
            "cand_office",
            "accepted_values",
        ): "size(array_distinct(flatten(collect_set(odd_offices))))",
        (
            "cand_name",
            "valid_candidates",
        ): f"if(bool_or(registered AND cand_name IS NULL), 0, {unregistered_count_expr})",
        ("total_contributions", "nonnegative"): "sum(negative)",
    }
    return _count_check_failures(stats_by_name, CANDIDATE_MART, checks)


def find_candidate_problems(candidate_totals: DataFrame) -> DataFrame:
    """Return the invalid rows of ``candidate_totals`` with a leading ``problem`` column."""
    duplicate_names = aggregate(
        candidate_totals, ["cand_name"], namesakes="count(*)"
    ).filter("namesakes > 1")
    problems_expr = """array_compact(array(
        if(cand_name IS NULL, 'null_name', NULL),
        if(namesakes IS NOT NULL, 'duplicate_name', NULL),
        if(total_contributions IS NULL, 'null_total', NULL),
        if(total_contributions < 0, 'negative_total', NULL)
    ))"""
    flagged = balanced_join(candidate_totals, duplicate_names, ["cand_name"], "left")
    return flagged.selectExpr(
        f"explode({problems_expr}) AS problem", *candidate_totals.columns
    )


def _count_check_failures(
    df: DataFrame, table: str, checks: Mapping[tuple[str, str], str]
) -> DataFrame:
    count_exprs = {
        f"check_{index}": f"CAST(coalesce({sql}, 0) AS BIGINT)"
        for index, sql in enumerate(checks.values())
    }
    stack_args = ", ".join(
        f"'{column}', '{check}', {alias}"
        for (column, check), alias in zip(checks, count_exprs)
    )
    stack_expr = (
        f"stack({len(checks)}, {stack_args}) AS (column_name, check_name, failures)"
    )
    return aggregate(df, [], **count_exprs).selectExpr(
        f"'{table}' AS table_name", stack_expr
    )
