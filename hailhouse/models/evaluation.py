"""Metrics for evaluating models on held-out trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of probability bins used for ranking. Bounds the rows that a single task has to sort.
_RANKING_STEPS = 10_000


def absolute_errors(
    scored: DataFrame, target_col: str, prediction_col: str, training: DataFrame
) -> dict[str, float | None]:
    """Return the mean absolute error of the model and of a baseline that always predicts the training median."""
    # The target is bounded, so rounding it to hundredths bounds the size of the histogram.
    histogram = training.groupBy(F.rint(F.col(target_col) * 100).alias("value")).count()
    median = histogram.selectExpr("percentile(value, 0.5, count) / 100").scalar()
    errors = scored.select(
        F.abs(F.col(target_col) - F.col(prediction_col)).alias("model"),
        F.abs(F.col(target_col) - median).alias("baseline"),
    )
    return (
        errors.selectExpr(
            "avg(model) AS mean_absolute_error", "avg(baseline) AS baseline_error"
        )
        .first()
        .asDict()
    )


def ranking_metrics(
    scored: DataFrame, target_col: str, prediction_col: str
) -> dict[str, float | None]:
    """Return the ROC AUC, the mean predicted probability and the observed positive rate."""
    bins = scored.groupBy(
        F.floor(F.col(prediction_col) * _RANKING_STEPS).alias("step")
    ).agg(
        F.expr(f"CAST(count_if({target_col}) AS DOUBLE) AS hits"),
        F.expr(f"CAST(count_if(NOT {target_col}) AS DOUBLE) AS misses"),
        F.sum(prediction_col).alias("expected_hits"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("step")) - F.col("misses") / 2
    metrics = bins.withColumn("outranked", negatives_below).selectExpr(
        "try_divide(sum(hits * outranked), sum(hits) * sum(misses)) AS area_under_roc",
        "sum(expected_hits) / sum(hits + misses) AS mean_probability",
        "sum(hits) / sum(hits + misses) AS actual_share",
    )
    return metrics.first().asDict()
