"""Detect overnight electric vehicle charging, using dispatches as training labels."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from tallywatt.functions.clock import HOUR, seconds_to_date
from tallywatt.models.features import get_complete_days, fit_linear
from tallywatt.schemas import METER_POINT_KEY
from tallywatt.session import checkpoint_to_shared_dir

# A night runs from noon UTC to the next noon.
NIGHT_START = 12 * HOUR

_NIGHT_KEY = (*METER_POINT_KEY, "night_date")

# Computed from the night's readings in time order (kwh) and in descending order (ranked). A charger switches on
# abruptly, usually between 20:00 and 08:00, and draws over 2.5 kWh per half hour for at most a few hours.
_FEATURE_EXPRESSIONS = {
    **{
        f"highest_{rank}": f"log1p(ranked[{rank - 1}])" for rank in (1, 2, 4, 8, 16, 24)
    },
    "steepest_rise": "log1p(greatest(array_max(zip_with(slice(kwh, 2, 47), kwh, (next, own) -> next - own)), 0))",
    "overnight_peak": "log1p(array_max(slice(kwh, 17, 24)))",
    "reaches_charger_power": "double(ranked[0] > 2.5)",
}


def detect_charging_nights(
    readings: DataFrame, dispatches: DataFrame, is_held_out: Column
) -> DataFrame:
    """Return a charging ``score`` from 0 to 1 for every complete night, based only on its cleaned readings.

    Trains a logistic regression whose label is whether a dispatch started during the night. Nights matching
    ``is_held_out``, a predicate on ``night_date`` or the meter point, are excluded from training.
    """
    dispatched_nights = (
        dispatches.where("start_at < end_at")
        .select(
            *METER_POINT_KEY,
            seconds_to_date(col("start_at") - NIGHT_START).alias("night_date"),
        )
        .distinct()
        .withColumn("planned", lit(True))
    )
    nights = checkpoint_to_shared_dir(
        get_complete_days(readings, NIGHT_START)
        .selectExpr(
            *METER_POINT_KEY,
            "usage_date AS night_date",
            "CAST(kwh AS array<double>) AS kwh",
        )
        .selectExpr("*", "sort_array(kwh, false) AS ranked")
        .selectExpr(
            *_NIGHT_KEY,
            *(
                f"{expression} AS {name}"
                for name, expression in _FEATURE_EXPRESSIONS.items()
            ),
        )
        .join(dispatched_nights, list(_NIGHT_KEY), "left")
        .withColumns(
            {"dispatched": col("planned").isNotNull(), "held_out": is_held_out}
        )
    )
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-4)
    model = fit_linear(
        nights.where("NOT held_out"),
        list(_FEATURE_EXPRESSIONS),
        col("dispatched"),
        estimator,
    )
    return nights.select(
        *_NIGHT_KEY,
        "dispatched",
        "held_out",
        (1 / (1 + exp(-model.column()))).alias("score"),
    )


def evaluate_detection(nights: DataFrame) -> dict[str, float | None]:
    """Return the label counts and the area under the ROC curve for the held-out nights."""
    test_df = nights.where("held_out").selectExpr(
        "score", "double(dispatched) AS label"
    )
    counts = test_df.selectExpr(
        "count_if(label = 1) AS dispatched", "count_if(label = 0) AS undispatched"
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test_df)
        if all(counts)
        else None
    )
    return {**counts.asDict(), "area_under_roc": auc}
