"""Churn prediction, where churn means no listens in the week after a cutoff."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, floor, lit

from spinlake.functions.clock import DAY_MS, to_epoch_millis
from spinlake.warehouse import staging
from spinlake.workspace import materialize

HORIZON_DAYS = 7

# Predicates for the daily event counts per user.
_FEATURE_CONDITIONS = {
    "listens": f"page = '{staging.PLAY_PAGE}'",
    "paid_events": "level = 'paid'",
    "likes": "page IN ('Thumbs Up', 'Add to Playlist')",
    "dislikes": "page = 'Thumbs Down'",
    "adverts": "page = 'Advert'",
    "errors": "page = 'Error'",
    "downgrades": "page IN ('Downgrade', 'Submit Downgrade')",
    "cancellations": "page = 'Cancel' OR auth = 'Cancelled'",
}

# Per-user aggregates of the daily counts. ``age`` is 1 on the day before the as-of date; later days are excluded.
_FEATURES = [
    *(f"log1p(sum(if(age > 0, {name}, 0)))" for name in _FEATURE_CONDITIONS),
    "log1p(sum(if(age BETWEEN 1 AND 7, listens, 0)))",
    "log1p(count_if(age BETWEEN 1 AND 7 AND listens > 0))",
    "log1p(count_if(age BETWEEN 1 AND 21 AND listens > 0))",
    "log(min(if(age > 0 AND listens > 0, age, NULL)))",
    "count_if(age > 0 AND listens > 0) / (max(age) + 7)",
]


def predict_churn(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each existing listener's ``churn_probability`` and actual ``churned`` label for the week from ``cutoff``.

    A logistic regression is trained on features as of one week before the cutoff, labeled with that week's churn, and
    then scores the features as of the cutoff. Events at or after the cutoff are used only to compute ``churned``.
    """
    daily_counts = (
        staging.filter_timed_events(events.filter(staging.has_user()))
        .groupBy(
            "user_id",
            floor((col("time_ms") - to_epoch_millis(cutoff)) / DAY_MS).alias("day"),
        )
        .agg(
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _FEATURE_CONDITIONS.items()
            ]
        )
    )
    user_features = materialize(
        daily_counts.withColumn("is_training", expr("explode(array(true, false))"))
        .withColumn("age", expr(f"if(is_training, {-HORIZON_DAYS}, 0) - day"))
        .filter(col("age") > -HORIZON_DAYS)
        .groupBy("user_id", "is_training")
        .agg(
            expr("sum(if(age > 0, listens, 0)) AS past_listens"),
            expr("sum(if(age <= 0, listens, 0)) = 0 AS churned"),
            expr(f"array({', '.join(_FEATURES)}) AS features"),
        )
        .filter("past_listens > 0")
    ).withColumn("features", array_to_vector(col("features")))

    training_df = user_features.filter("is_training").withColumn(
        "label", col("churned").cast("double")
    )
    scoring_df = user_features.filter("NOT is_training")
    num_examples, num_churned = training_df.agg(count("*"), count_if("churned")).first()
    if 0 < num_churned < num_examples:
        scoring_df = (
            LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4)
            .fit(training_df)
            .transform(scoring_df)
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        # Fall back to the smoothed base rate when the training set is empty or has a single class.
        probability = lit((num_churned + 1) / (num_examples + 2))
    return scoring_df.select(
        "user_id", "past_listens", probability.alias("churn_probability"), "churned"
    )
