"""Predict delivery times from purchase-time features, calibrated on historical deliveries.

A ridge regression predicts the square root of the delivery time, a transform that stabilizes the
variance across short and long distances. The median and 95th percentile of the training residuals
are added to the prediction to derive the expected and promised delivery times.
"""

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    month,
    sqrt,
    when,
)

from orderloom.functions.geo import great_circle_km
from orderloom.functions.times import SECONDS_PER_DAY, seconds_between
from orderloom.operators.quantiles import describe
from orderloom.sources import files
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.warehouse.cleaning import ZIP_PREFIX
from orderloom.warehouse.terms import DELIVERED, DELIVERED_AT, PURCHASED_AT

QUANTILES = {"expected_days": 0.5, "promised_days": 0.95}
NUMERIC_FEATURES = ("km", "log_km", "log_freight", "log_weight", "log_items")
CATEGORICAL_FEATURES = (
    "customer_state",
    "seller_state",
    "same_state",
    "month",
    "is_placed",
    "has_freight",
)
MAX_DISTANCE_KM = 5_000.0
_HASHED_FEATURES = 2**12


def build_order_features(
    facts_df: DataFrame,
    items_df: DataFrame,
    products_df: DataFrame,
    sellers_df: DataFrame,
    coordinates_df: DataFrame,
) -> DataFrame:
    """Build nullable features for each order, plus ``actual_days`` for delivered orders.

    ``facts_df`` must include the customer columns. An order's origin is the mean of its items'
    seller coordinates.
    """
    coordinates_df = materialize(coordinates_df.select(ZIP_PREFIX, "lat", "lng"))
    origins_df = coordinates_df.toDF("seller_zip_code_prefix", "from_lat", "from_lng")
    destinations_df = coordinates_df.toDF(
        "customer_zip_code_prefix", "to_lat", "to_lng"
    )
    weight = col("product_weight_g")
    item_features_df = (
        items_df.join(products_df.select("product_id", weight), "product_id", "left")
        .join(
            sellers_df.join(origins_df, "seller_zip_code_prefix", "left"),
            "seller_id",
            "left",
        )
        .groupBy("order_id")
        .agg(
            log(count("*")).alias("log_items"),
            log1p(avg("freight_value")).alias("log_freight"),
            log1p(F.max(when(weight < float("inf"), weight))).alias("log_weight"),
            F.min("seller_state").alias("seller_state"),
            *[avg(name).alias(name) for name in ("from_lat", "from_lng")],
        )
    )
    # Swapped coordinates can put a ZIP prefix on another continent, so outliers are nulled below.
    distance_km = great_circle_km(
        *map(col, ["from_lat", "from_lng", "to_lat", "to_lng"])
    )
    days = seconds_between(col(PURCHASED_AT), col(DELIVERED_AT)) / SECONDS_PER_DAY
    return (
        facts_df.join(destinations_df, "customer_zip_code_prefix", "left")
        .join(item_features_df, "order_id", "left")
        .withColumn("km", when(distance_km <= MAX_DISTANCE_KM, distance_km))
        .withColumns(
            {
                "log_km": log1p("km"),
                "is_placed": isnotnull("km"),
                "has_freight": isnotnull("log_freight"),
                "same_state": col("seller_state") == col("customer_state"),
                "month": month(PURCHASED_AT).cast("string"),
                "actual_days": when(
                    (col("order_status") == DELIVERED) & (days >= 0), days
                ),
            }
        )
        .select(
            "order_id",
            PURCHASED_AT,
            DELIVERED_AT,
            "actual_days",
            *NUMERIC_FEATURES,
            *CATEGORICAL_FEATURES,
        )
    )


@dataclass(frozen=True)
class PromiseModel:
    """A fitted feature hashing and regression pipeline, with a residual offset per quantile."""

    regression: PipelineModel
    margins: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "PromiseModel":
        """Fit on all given rows from ``build_order_features``.

        Every row must have ``actual_days``. Materialize the input first.
        """
        hasher = FeatureHasher(
            inputCols=[*NUMERIC_FEATURES, *CATEGORICAL_FEATURES],
            outputCol="features",
            numFeatures=_HASHED_FEATURES,
        )
        train_df = train_df.withColumn("label", sqrt("actual_days"))
        ridge = LinearRegression(regParam=0.01, solver="l-bfgs")
        regression = Pipeline(stages=[hasher, ridge]).fit(train_df)
        residuals_df = regression.transform(train_df).selectExpr(
            "label - prediction AS error"
        )
        with scratch_scope(train_df.sparkSession):
            margins = describe(materialize(residuals_df), ["error"], QUANTILES).first()
        return cls(regression, {name: margins[name] for name in QUANTILES})

    def predict(self, orders_df: DataFrame) -> DataFrame:
        """Add ``expected_days`` and ``promised_days``, even for orders with missing features."""
        sqrt_days = {
            name: col("prediction") + margin for name, margin in self.margins.items()
        }
        prediction_cols = [
            (greatest(value, lit(0.0)) ** 2).alias(name)
            for name, value in sqrt_days.items()
        ]
        return self.regression.transform(orders_df).select(
            *orders_df.columns, *prediction_cols
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.regression.write().overwrite().save(files.join_path(folder, "regression"))
        files.write_text(
            spark, files.join_path(folder, "margins.json"), json.dumps(self.margins)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PromiseModel":
        margins = json.loads(
            files.read_text(spark, files.join_path(folder, "margins.json"))
        )
        return cls(PipelineModel.load(files.join_path(folder, "regression")), margins)
