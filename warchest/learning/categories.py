"""Predict categories for expenditures that were filed without one."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from warchest.codes import DEFAULT_CYCLES
from warchest.functions.fingerprints import fingerprint
from warchest.functions.literals import literal
from warchest.operators.joins import balanced_join
from warchest.operators.ranking import top_n
from warchest.operators.rows import aggregate
from warchest.sources.files import materialize
from warchest.sources.inputs import open_tables
from warchest.sources.warehouse import Warehouse

SMOOTHING = 0.05

# Approximate maximum number of (input, category) pairs scored per task, to bound task memory.
SCORES_PER_TASK = 500_000

_MODEL_DIR = "models/expenditure_category"
_TOKENS = r"""array_distinct(concat(
    transform(regexp_extract_all(upper(coalesce(purpose, '')), r'(\p{L}+|\p{N}+)'), word -> concat('purpose ', word)),
    transform(regexp_extract_all(upper(coalesce(name, '')), r'(\p{L}+|\p{N}+)'), word -> concat('payee ', word)),
    array(concat_ws(' ', 'size', floor(log1p(abs(transaction_amt)))))
))"""
# Cast log-likelihoods to decimals so that sums, and therefore ties, do not depend on row order.
_LOG = "CAST(ln({}) AS DECIMAL(8,6))".format


def expenditure_category_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cycle: int = DEFAULT_CYCLES[-1],
    output: str | None = None,
) -> DataFrame:
    """Train on earlier cycles and predict a category for each expenditure in ``cycle``.

    The fitted model, predictions and accuracy are written to ``<output>/models/expenditure_category``. Accuracy is
    measured on the cycle's held-out labels and reported alongside a majority-class baseline. If there is no labelled
    training data, all predictions are null and nothing is saved.
    """
    warehouse = Warehouse(spark, output)
    expenditures_df = open_tables(spark, data_dir).dataset("operating_expenditures")
    output_columns = ["sub_id", "name", "purpose", "transaction_amt", "category_desc"]
    cycle_df = expenditures_df.filter(f"cycle_year = {int(cycle)}").select(
        *output_columns
    )
    model = CategoryModel.fit(expenditures_df.filter(f"cycle_year < {int(cycle)}"))
    if (majority_category := model.commonest()[0]) is None:
        return cycle_df.selectExpr(
            "*", "string(NULL) AS predicted_category", "double(NULL) AS confidence"
        )

    predictions_df = warehouse.publish(
        model.save(warehouse).predict(cycle_df), f"{_MODEL_DIR}/predictions"
    )
    metrics_df = aggregate(
        predictions_df,
        [],
        labelled_rows="count(category_desc)",
        accuracy="avg(int(predicted_category = category_desc))",
        baseline_accuracy=f"avg(int({literal(majority_category)} = category_desc))",
    )
    warehouse.publish(metrics_df, f"{_MODEL_DIR}/metrics")
    return predictions_df


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes classifier over purpose tokens, payee tokens and the amount's order of magnitude.

    Categories are free text, so the model is stored as two tables of unbounded size and applied with joins.
    ``categories`` holds each category's prior (``share``) and the log-likelihood of an ``unseen`` token. ``evidence``
    holds the ``gain`` over that baseline for each token observed in the category.
    """

    categories: DataFrame
    evidence: DataFrame

    @classmethod
    def fit(cls, expenditures_df: DataFrame) -> CategoryModel:
        labelled_df = expenditures_df.filter("category_desc IS NOT NULL")
        tokens_df = labelled_df.selectExpr(
            "category_desc AS category", f"explode({_TOKENS}) AS token"
        )
        counts_df = materialize(
            aggregate(tokens_df, ["category", "token"], n="count(*)"), "token-counts"
        )
        # Every row has exactly one size token, so counting those tokens gives the row count.
        row_count_expr = "sum(if(startswith(token, 'size'), n, 0))"
        vocab_size, row_count = aggregate(
            counts_df, [], vocabulary="count(DISTINCT token)", filed=row_count_expr
        ).first()
        unseen_log_prob_expr = _LOG(
            f"{SMOOTHING}D / (sum(n) + {SMOOTHING * vocab_size}D)"
        )
        return cls(
            aggregate(
                counts_df,
                ["category"],
                share=f"{row_count_expr} / {row_count or 1}",
                unseen=unseen_log_prob_expr,
            ),
            counts_df.selectExpr(
                "token", "category", f"{_LOG(f'1 + n / {SMOOTHING}D')} AS gain"
            ),
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> CategoryModel:
        return cls(
            warehouse.read(f"{_MODEL_DIR}/model/categories"),
            warehouse.read(f"{_MODEL_DIR}/model/evidence"),
        )

    def save(self, warehouse: Warehouse) -> CategoryModel:
        """Save the model and return a copy backed by the stored tables."""
        return CategoryModel(
            *(
                warehouse.publish(df, f"{_MODEL_DIR}/model/{name}")
                for name, df in vars(self).items()
            )
        )

    def commonest(self) -> tuple[str | None, float | None]:
        """Return the most frequent category and its prior probability."""
        return top_n(self.categories, 1, "share", ["category"]).select(
            "category", "share"
        ).first() or (None, None)

    def predict(self, expenditures_df: DataFrame) -> DataFrame:
        """Add ``predicted_category`` and ``confidence`` columns to ``expenditures_df``.

        Inputs are deduplicated and scored only against categories that share a token with them. Inputs with no known
        tokens fall back to the most frequent category. Adaptive query execution does not anticipate the join fan-out
        from scoring, so the partition count is derived from the estimated number of scores.
        """
        min_partitions = math.ceil(
            expenditures_df.count() * self.categories.count() / SCORES_PER_TASK
        )
        num_partitions = max(
            min_partitions, expenditures_df.sparkSession.sparkContext.defaultParallelism
        )
        tokenized_df = expenditures_df.selectExpr("*", f"{_TOKENS} AS tokens")
        tokenized_df = tokenized_df.selectExpr(
            "*", f"{fingerprint(['tokens'])} AS input"
        )
        distinct_inputs_df = (
            tokenized_df.select("input", "tokens")
            .repartition(num_partitions, "input")
            .distinct()
        )
        tokens_df = distinct_inputs_df.selectExpr("input", "explode(tokens) AS token")
        # Flag one row per token so that the same join also counts each input's in-vocabulary tokens.
        evidence_df = self.evidence.selectExpr(
            "*", "category = min(category) OVER (PARTITION BY token) AS marked"
        )
        # Spark skips this shuffle when the evidence table is small enough to broadcast.
        matched_df = balanced_join(tokens_df, evidence_df, ["token"]).repartition(
            num_partitions, "input"
        )
        gains_df = aggregate(
            matched_df,
            ["input", "category"],
            gain="sum(gain)",
            marks="count_if(marked)",
        )
        scores_df = balanced_join(gains_df, self.categories, ["category"]).repartition(
            num_partitions, "input"
        )
        scores_df = scores_df.selectExpr(
            "*", "sum(marks) OVER (PARTITION BY input) AS known"
        )
        scores_df = scores_df.selectExpr(
            "input", "category", "ln(share) + double(known * unseen + gain) AS score"
        )
        odds_df = scores_df.selectExpr(
            "*", "exp(score - max(score) OVER (PARTITION BY input)) AS odds"
        )
        predictions_df = aggregate(
            odds_df,
            ["input"],
            best="min(struct(-score, category)).category",
            posterior="1 / sum(odds)",
        )
        majority_category, prior = self.commonest()
        return balanced_join(
            tokenized_df.drop("tokens"), predictions_df, ["input"], "left"
        ).selectExpr(
            *expenditures_df.columns,
            f"coalesce(best, {literal(majority_category)}) AS predicted_category",
            f"coalesce(posterior, double({prior or 'NULL'})) AS confidence",
        )
