"""Predict churn for active listeners."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from playtally.functions.wallclock import calendar_date
from playtally.models.holdout import days_before, last_listen_date
from playtally.scratch import materialize


def listener_churn_scores(
    plays: DataFrame, users: DataFrame, horizon_days: int = 14, history_days: int = 28
) -> DataFrame:
    """Score churn risk for listeners who were active just before the last ``horizon_days``.

    ``churned`` is true if the listener had no plays in that period, and ``churn_score`` is the
    probability predicted by a logistic regression. The model is trained with the cutoff one
    horizon earlier, so plays from the test period cannot leak into the scores.
    """
    dataset = materialize(
        _build_labeled_features(plays, users, horizon_days, history_days), "churn-cases"
    )
    dataset = dataset.withColumns(
        {
            "features": array_to_vector("features"),
            "label": col("churned").cast("double"),
        }
    )
    scored = _train_and_score(
        training=dataset.filter("horizons_ago = 2"),
        test=dataset.filter("horizons_ago = 1"),
    )
    return scored.select("user_id", "recent_plays", "churned", "churn_score")


def _build_labeled_features(
    plays: DataFrame, users: DataFrame, horizon_days: int, history_days: int
) -> DataFrame:
    """Return one row per active listener and cutoff, with pre-cutoff features and a churn label."""
    last_date = last_listen_date(plays)
    days_after_cutoff = col("horizons_ago") * horizon_days
    age = col("age")
    in_history = age >= 0
    activity = (
        plays.groupBy("user_id", days_before(last_date).alias("age"))
        .agg(count("*").alias("plays"))
        .filter(age < 2 * horizon_days + history_days)
        .withColumn("horizons_ago", explode(lit([1, 2])))
        .withColumn("age", age - days_after_cutoff)
        .filter(age.between(-horizon_days, history_days - 1))
        .groupBy("user_id", "horizons_ago")
        .agg(
            bool_and(in_history).alias("churned"),
            F.sum(when(in_history, col("plays"))).alias("recent_plays"),
            count_if(in_history).alias("active_days"),
            count_if(age.between(0, 6)).alias("active_days_last_week"),
            F.min(when(in_history, age)).alias("days_silent"),
            F.max(age).alias("days_known"),
        )
        .filter("active_days > 0")
    )
    cutoff = date_sub(lit(last_date).cast("date"), days_after_cutoff)
    is_new_user = datediff(cutoff, calendar_date("created_at")).between(0, history_days)
    features = array(
        log1p("recent_plays"),
        log1p("active_days"),
        log1p("active_days_last_week"),
        col("days_silent") / history_days,
        col("days_known") / history_days,
        is_new_user.eqNullSafe(True).cast("double"),
    )
    return activity.join(
        users.select("user_id", "created_at"), "user_id", "left"
    ).select(
        "user_id", "horizons_ago", "recent_plays", "churned", features.alias("features")
    )


def _train_and_score(training: DataFrame, test: DataFrame) -> DataFrame:
    num_examples, num_churned = training.agg(count("*"), count_if("churned")).first()
    if num_churned in (0, num_examples):
        # Training needs both classes, so fall back to the Laplace-smoothed churn rate.
        return test.withColumn(
            "churn_score", lit((num_churned + 1) / (num_examples + 2))
        )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(training)
    return model.transform(test).withColumn(
        "churn_score", vector_to_array("probability")[1]
    )
