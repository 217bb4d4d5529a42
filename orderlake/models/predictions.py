"""Two linear models on order attributes, trained on orders before a cutoff date and applied to the rest.

Categorical features use feature hashing rather than indexing. This needs no extra pass over the data
and no vocabulary, and a value unseen in training contributes nothing to the prediction.
"""

from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    hour,
    least,
    lit,
    log1p,
    when,
)

from orderlake import demo
from orderlake.functions.values import normalize_shop_code
from orderlake.sinks.scratch import Scratch
from orderlake.warehouse.schema import LOADED_LINES
from orderlake.warehouse.stored import ACCEPTED, REJECTED, get_distinct_orders

_NUM_HASH_FEATURES = 2**14

DECLINE_INPUT_COLUMNS = (
    "payment_provider",
    "card_brand",
    "installments",
    "order_total",
    "sales_application",
    "created_at",
)
DELIVERY_FEATURES = ("region_code", "order_type", "sales_application", "shop_code")


def payment_decline_model(
    spark: SparkSession,
    folder: str,
    cutoff: date = demo.TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train a payment decline classifier and score the orders on or after ``cutoff``."""
    lines = LOADED_LINES.read(spark, folder)
    return predict_payment_declines(
        lines, cutoff, model_path or Scratch(spark).path("model")
    )


def predict_payment_declines(
    lines: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Return the decline probability and true label of each accepted or rejected order on or after ``cutoff``.

    The model is saved to ``model_path``, which must not already exist.
    """
    features = {
        "provider": col("payment_provider"),
        "card": coalesce("card_brand", lit("no card")),
        "channel": col("sales_application"),
        "quarter_of_day": floor(hour("created_at") / 6).cast("string"),
        "installment_count": least(coalesce("installments", lit(1)), lit(48)).cast(
            "double"
        ),
        # Bin the total in steps of roughly 25% so that similar orders aggregate into one weighted example.
        "log_total": floor(4 * log1p(greatest("order_total", lit(0)))).cast("double"),
        "total_unknown": col("order_total").isNull().cast("double"),
    }
    labelled_orders = (
        get_distinct_orders(
            lines, ["business_date", "payment_status", *DECLINE_INPUT_COLUMNS]
        )
        .filter(col("payment_status").isin(ACCEPTED, REJECTED))
        .withColumns({"rejected": col("payment_status") == REJECTED, **features})
    )
    examples = (
        labelled_orders.filter(col("business_date") < cutoff)
        .groupBy(*features, col("rejected").cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    orders_to_score = labelled_orders.filter(col("business_date") >= cutoff)

    estimator = LogisticRegression(
        weightCol="weight", regParam=0.02, maxIter=50, tol=1e-4, family="binomial"
    )
    if not _train(examples, list(features), estimator, model_path):
        return orders_to_score.select("order_key", "rejected", lit(0.5).alias("score"))
    scored = PipelineModel.load(model_path).transform(orders_to_score)
    return scored.select(
        "order_key", "rejected", vector_to_array(scored.probability)[1].alias("score")
    )


def delivery_days_model(
    spark: SparkSession,
    folder: str,
    cutoff: date = demo.TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train a regression model to impute the promised delivery time where the source has none.

    Returns the prediction for each order on or after ``cutoff``, along with the known value if any. The
    model is saved to ``model_path``, which must not already exist.
    """
    lines = LOADED_LINES.read(spark, folder)
    features = {
        "region": col("region_code"),
        "type": col("order_type"),
        "channel": col("sales_application"),
        "shop": normalize_shop_code("shop_code"),
        "partner_shop": normalize_shop_code("shop_code").isNotNull().cast("double"),
    }
    orders = get_distinct_orders(
        lines, ["business_date", "delivery_days", *DELIVERY_FEATURES]
    ).withColumns(
        {"known_days": when(col("delivery_days") > 0, col("delivery_days")), **features}
    )
    examples = (
        orders.filter((col("business_date") < cutoff) & col("known_days").isNotNull())
        .groupBy(*features)
        .agg(avg("known_days").alias("label"), count("*").alias("weight"))
    )
    orders_to_score = orders.filter(col("business_date") >= cutoff)

    model_path = model_path or Scratch(spark).path("model")
    estimator = LinearRegression(
        weightCol="weight", regParam=0.02, maxIter=50, tol=1e-4, solver="l-bfgs"
    )
    if not _train(examples, list(features), estimator, model_path):
        return orders_to_score.select(
            "order_key", "known_days", lit(0.0).alias("predicted_days")
        )
    scored = PipelineModel.load(model_path).transform(orders_to_score)
    return scored.select(
        "order_key",
        "known_days",
        greatest("prediction", lit(0.0)).alias("predicted_days"),
    )


def _train(
    examples: DataFrame,
    feature_columns: list[str],
    estimator: Estimator,
    model_path: str,
) -> bool:
    """Fit and save a model. Return False, without saving, if there are no training examples.

    The examples are orders grouped by feature values and weighted by count. This gives the same fit,
    while each optimiser iteration scans only the distinct feature combinations rather than every order.
    """
    with Scratch(examples.sparkSession) as scratch:
        examples = scratch.keep(examples)
        if examples.isEmpty():
            return False
        hasher = FeatureHasher(
            inputCols=feature_columns,
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        )
        Pipeline(stages=[hasher, estimator]).fit(examples).save(model_path)
    return True
