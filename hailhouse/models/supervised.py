"""Training and scoring jobs for trip-level models."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from hailhouse.models import linear, registry
from hailhouse.models.evaluation import absolute_errors, ranking_metrics
from hailhouse.models.linear import ModelSpec, Weights
from hailhouse.sources.table import TableSpec
from hailhouse.warehouse import Warehouse

log = logging.getLogger(__name__)


def train_and_score(
    warehouse: Warehouse, spec: ModelSpec, trips: DataFrame, cutoff: date
) -> DataFrame:
    """Train on usable trips before ``cutoff`` and return predictions for those on or after it.

    The weights, scored trips and evaluation metrics are all stored in the warehouse.
    """
    train_df = trips.where(spec.usable).where(
        f"pickup_datetime < TIMESTAMP_NTZ '{cutoff}'"
    )
    weights = linear.train(spec, train_df)
    scored_df = _score_trips(
        spec, weights, trips.where(f"pickup_datetime >= TIMESTAMP_NTZ '{cutoff}'")
    )
    if weights is None:
        log.warning("%s: there are no usable trips before %s", spec.name, cutoff)
        return scored_df

    scores_table = warehouse[
        TableSpec("analytics", f"{spec.name}_scores", dict(scored_df.dtypes))
    ]
    warehouse.run_together(
        lambda: scores_table.replace(scored_df),
        lambda: registry.store_weights(warehouse, spec.name, weights),
    )
    eval_args = scores_table.read(), spec.target, spec.prediction
    metrics = (
        absolute_errors(*eval_args, train_df)
        if spec.bounds
        else ranking_metrics(*eval_args)
    )
    registry.record_metrics(warehouse, spec.name, metrics)
    return scores_table.read()


def score(warehouse: Warehouse, spec: ModelSpec, trips: DataFrame) -> DataFrame:
    """Score the usable trips in a batch or streaming DataFrame with the stored model."""
    return _score_trips(spec, registry.load_weights(warehouse, spec.name), trips)


def _score_trips(
    spec: ModelSpec, weights: Weights | None, trips: DataFrame
) -> DataFrame:
    return linear.with_prediction(spec, weights, trips.where(spec.usable)).select(
        *spec.shown, spec.prediction
    )
