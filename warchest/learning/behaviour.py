"""Donor behaviour models: retention prediction and segmentation."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from warchest.analytics.donors import get_positive_contributions
from warchest.codes import DEFAULT_CYCLES
from warchest.functions.literals import is_in
from warchest.functions.money import total
from warchest.operators.rows import aggregate
from warchest.runs import run_concurrently
from warchest.sources.files import materialize
from warchest.sources.inputs import open_tables
from warchest.sources.warehouse import Warehouse

NUM_SEGMENTS = 5
KMEANS_STARTS = 3

# A contribution's month index within its cycle (0-23). Out-of-range and missing dates are clamped to the bounds.
_MONTH = "least(23, greatest(0, (year(transaction_dt) - cycle_year + 1) * 12 + month(transaction_dt) - 1))"
# Count active months with a 24-bit mask so that the aggregation needs only one distinct count.
_RETURN_FEATURES = {
    "frequency": "log(count(*))",
    "typical_gift": "avg(log1p(transaction_amt))",
    "active_months": f"log(bit_count(bit_or(shiftleft(1L, {_MONTH}))))",
    "breadth": "log(greatest(count(DISTINCT cmte_id), 1))",
    "recency": f"max({_MONTH}) / 23",
}


def donor_return_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cycle: int = DEFAULT_CYCLES[-1],
    output: str | None = None,
) -> DataFrame:
    """Return each previous-cycle donor's probability of contributing in ``cycle``, along with the actual outcome.

    A logistic regression is trained on the two preceding cycles, so no data from ``cycle`` leaks into the predictions.
    The model, predictions and ROC AUC are written to ``<output>/models/donor_return``.
    """
    warehouse = Warehouse(spark, output)
    model_dir = "models/donor_return"
    contributions_df = get_positive_contributions(open_tables(spark, data_dir)).filter(
        is_in("cycle_year", [cycle - 4, cycle - 2, cycle])
    )
    next_cycle_expr = (
        "lead(cycle_year) OVER (PARTITION BY name, zip5 ORDER BY cycle_year)"
    )
    features_df = donor_habits(contributions_df).selectExpr(
        "*", f"double({next_cycle_expr} <=> cycle_year + 2) AS label"
    )
    features_df = materialize(
        features_df.filter(f"cycle_year < {cycle}"), "donor-habits"
    )

    train_df = features_df.filter(f"cycle_year = {cycle - 4}")
    if train_df.isEmpty():
        raise ValueError(f"There are no donors of {cycle - 4} to learn from")
    assembler = VectorAssembler(inputCols=list(_RETURN_FEATURES), outputCol="features")
    model = Pipeline(
        stages=[
            assembler,
            LogisticRegression(family="binomial", regParam=0.05, tol=1e-4),
        ]
    ).fit(train_df)

    def predict_and_evaluate() -> DataFrame:
        scored_df = predict_returns(
            model, features_df.filter(f"cycle_year = {cycle - 2}")
        )
        scored_df = scored_df.selectExpr(
            "name", "zip5", "gifts", "total", "probability", "label = 1 AS gave_again"
        )
        predictions_df = warehouse.publish(scored_df, f"{model_dir}/predictions")
        roc_auc = BinaryClassificationEvaluator(
            rawPredictionCol="probability"
        ).evaluate(
            predictions_df.selectExpr("probability", "double(gave_again) AS label")
        )
        metrics_df = aggregate(
            predictions_df, [], donors="count(*)", returned="count_if(gave_again)"
        )
        warehouse.publish(
            metrics_df.withColumn("area_under_roc", lit(roc_auc)),
            f"{model_dir}/metrics",
        )
        return predictions_df

    def save_model() -> None:
        model.write().overwrite().save((warehouse.root / f"{model_dir}/model").path)

    return run_concurrently(
        spark, lambda step: step(), [predict_and_evaluate, save_model]
    )[0]


def donor_habits(contributions_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``get_positive_contributions`` into retention features per donor and cycle."""
    group_keys = ["name", "zip5", "cycle_year"]
    return aggregate(
        contributions_df,
        group_keys,
        gifts="count(*)",
        total=total("transaction_amt"),
        **_RETURN_FEATURES,
    )


def predict_returns(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add the next-cycle contribution ``probability`` to ``donor_habits`` rows using a fitted or reloaded ``model``."""
    return features_df.selectExpr(
        "*", f"{_probability_expr(model.stages[-1])} AS probability"
    )


def donor_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    cycle: int = DEFAULT_CYCLES[-1],
    output: str | None = None,
) -> DataFrame:
    """Cluster a cycle's donors into five segments by contribution count, total amount and number of committees.

    K-means runs on the log-transformed, standardised features with several seeds, and the lowest-cost model is used.
    Donors with identical features are collapsed into one weighted point. Each segment's size and centroid, also
    expressed in contributions, dollars and committees, are written to ``<output>/models/donor_segments``.
    """
    warehouse = Warehouse(spark, output)
    model_dir = "models/donor_segments"
    feature_exprs = {
        "gifts": "count(*)",
        "total": total("transaction_amt"),
        "committees": "count(DISTINCT cmte_id)",
    }
    contributions_df = get_positive_contributions(open_tables(spark, data_dir)).filter(
        is_in("cycle_year", [cycle])
    )
    donors_df = materialize(
        aggregate(contributions_df, ["name", "zip5"], **feature_exprs), "donors"
    )

    stats_exprs = {
        name: f"array(avg(log1p({name})), stddev_pop(log1p({name})))"
        for name in feature_exprs
    }
    scaled_exprs = [
        f"(log1p({name}) - {mean}D) / {stddev}D" if (stddev or 0) > 1e-9 else "0D"
        for name, (mean, stddev) in aggregate(donors_df, [], **stats_exprs)
        .first()
        .asDict()
        .items()
    ]
    features_col = array_to_vector(expr(f"array({', '.join(scaled_exprs)})"))
    points_df = materialize(
        aggregate(donors_df, list(feature_exprs), donors="count(*)"), "points"
    ).withColumn("features", features_col)
    model = _fit_segments(points_df)

    weighted_mean = "sum(donors * {}) / sum(donors)".format
    centroids_df = aggregate(
        model.transform(points_df),
        ["segment"],
        donors="sum(donors)",
        centre=f"array({', '.join(map(weighted_mean, scaled_exprs))})",
        **{
            f"typical_{name}": f"expm1({weighted_mean(f'log1p({name})')})"
            for name in feature_exprs
        },
    )
    warehouse.publish(centroids_df, f"{model_dir}/centres")
    return model.transform(donors_df.withColumn("features", features_col)).drop(
        "features"
    )


def _fit_segments(points_df: DataFrame) -> Transformer:
    if points_df.limit(2).count() < 2:
        return SQLTransformer(statement="SELECT *, 0 AS segment FROM __THIS__")
    params = {
        "k": NUM_SEGMENTS,
        "tol": 1e-2,
        "weightCol": "donors",
        "predictionCol": "segment",
    }
    estimators = [KMeans(seed=seed, **params) for seed in range(KMEANS_STARTS)]
    models = run_concurrently(
        points_df.sparkSession, lambda estimator: estimator.fit(points_df), estimators
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _probability_expr(model: LogisticRegressionModel) -> str:
    """Express the fitted model in SQL, which supports codegen and avoids serializing the model to executors."""
    terms = (
        f"{weight}D * {feature}"
        for weight, feature in zip(model.coefficients.toArray(), _RETURN_FEATURES)
    )
    return f"1 / (1 + exp(-(double('{model.intercept}') + {' + '.join(terms)})))"
