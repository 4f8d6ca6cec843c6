"""Model registry: two small warehouse tables holding fitted weights and evaluation metrics."""

import logging
from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime

from hailhouse.models.linear import Weights
from hailhouse.sources.frames import create_local_df
from hailhouse.sources.table import Partitioning, TableSpec
from hailhouse.warehouse.store import MissingStep, Warehouse

log = logging.getLogger(__name__)

# The latest weights for each model.
MODEL_WEIGHTS = TableSpec(
    "analytics",
    "model_weights",
    {"model": "string", "feature": "string", "value": "string", "weight": "double"},
    key=("model", "feature", "value"),
    partitioning=Partitioning("model", "string", "model"),
)

# One row per training run and metric.
MODEL_METRICS = TableSpec(
    "analytics",
    "model_metrics",
    {
        "model": "string",
        "trained_at": "timestamp_ntz",
        "metric": "string",
        "value": "double",
    },
    appendable=True,
)


def store_weights(warehouse: Warehouse, model_name: str, weights: Weights) -> None:
    rows = [
        (model_name, name, value, weight)
        for name, values in weights.items()
        for value, weight in values.items()
    ]
    df = create_local_df(warehouse.spark, rows, MODEL_WEIGHTS.columns)
    warehouse[MODEL_WEIGHTS].replace_partitions(
        df.coalesce(1), [model_name], into=model_name
    )


def load_weights(warehouse: Warehouse, model_name: str) -> Weights:
    weights = defaultdict(dict)
    for row in warehouse[MODEL_WEIGHTS].read([model_name]).collect():
        weights[row.feature][row.value] = row.weight
    if not weights:
        raise MissingStep(f"the warehouse has no {model_name} yet")
    return dict(weights)


def record_metrics(
    warehouse: Warehouse, model_name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log and store the model's evaluation metrics."""
    log.info("%s: %s", model_name, metrics)
    now = datetime.now()
    rows = [(model_name, now, metric, value) for metric, value in metrics.items()]
    warehouse[MODEL_METRICS].append(
        create_local_df(warehouse.spark, rows, MODEL_METRICS.columns).coalesce(1)
    )
