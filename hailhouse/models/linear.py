"""Trip-level linear models, fitted with MLlib and scored by looking up and summing their weights.

Trips are first aggregated into weighted cells by binning their features. This is the only scan of the
training rows: the solver iterates over the cells, whose count is bounded by feature cardinality.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import islice

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailhouse.sources.frames import create_local_df
from hailhouse.sources.scratch import materialize_with_metrics

# Fitted weights by feature: one per categorical value seen in training, or a single weight keyed by None.
Weights = Mapping[str, Mapping[str | None, float]]
INTERCEPT = "intercept"

# Numeric features are log-transformed, so a cell spans about 10% of the underlying value.
_CELL_WIDTH = 0.1


@dataclass(frozen=True)
class ModelSpec:
    """A model's target, row filter and features. All expressions are Spark SQL.

    ``categories`` may have any values; ``numbers`` must be finite and non-null. If ``bounds`` is set,
    the ``target`` column is a positive quantity, fitted on a log scale with predictions clamped to
    the bounds. Otherwise it is a boolean whose probability is predicted. ``penalty`` is the
    regularization strength, expressed as an equivalent number of trips.
    """

    name: str
    usable: str
    target: str
    prediction: str
    categories: Mapping[str, str]
    numbers: Mapping[str, str]
    shown: tuple[str, ...]
    bounds: tuple[float, float] | None = None
    penalty: float = 5.0


def train(spec: ModelSpec, trips: DataFrame) -> Weights | None:
    """Fit the model to usable trips and return its weights, or None if there are no trips."""
    cells, metrics = materialize_with_metrics(
        _aggregate_cells(spec, trips), trips="sum(weight)"
    )
    if not metrics["trips"]:
        return None

    index_cols, encoded_cols = (
        [f"{name}_{suffix}" for name in spec.categories]
        for suffix in ("code", "encoded")
    )
    params = {
        "weightCol": "weight",
        "regParam": spec.penalty / metrics["trips"],
        "standardization": False,
    }
    stages = [
        StringIndexer(
            inputCols=list(spec.categories), outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(
            inputCols=index_cols, outputCols=encoded_cols, handleInvalid="keep"
        ),
        VectorAssembler(inputCols=[*spec.numbers, *encoded_cols], outputCol="features"),
        # A small L1 term selects the solver that handles category indices that never occur.
        (
            LinearRegression(elasticNetParam=0.001, **params)
            if spec.bounds
            else LogisticRegression(**params)
        ),
    ]
    indexer, encoder, _, model = Pipeline(stages=stages).fit(cells).stages

    coefficients = iter(model.coefficients.toArray().tolist())
    weights = {INTERCEPT: {None: model.intercept}} | {
        name: {None: next(coefficients)} for name in spec.numbers
    }
    for name, labels, size in zip(
        spec.categories, indexer.labelsArray, encoder.categorySizes
    ):
        # Nulls are trained under the index after the last label; that coefficient is discarded.
        weights[name] = dict(zip(labels, list(islice(coefficients, size))))
    return weights


def with_prediction(
    spec: ModelSpec, weights: Weights | None, trips: DataFrame
) -> DataFrame:
    """Add a prediction column to usable trips, null without weights. Null and unseen categories contribute zero."""
    if weights is None:
        return trips.withColumn(spec.prediction, F.lit(None).cast("double"))
    score = F.lit(weights[INTERCEPT][None])
    for name, numeric_expr in spec.numbers.items():
        score += F.expr(numeric_expr) * weights[name][None]
    for name, category_expr in spec.categories.items():
        key_col = f"_{name}"
        effect_col = f"_{name}_effect"
        lookup = create_local_df(
            trips.sparkSession,
            weights.get(name, {}).items(),
            {key_col: "string", effect_col: "double"},
        )
        trips = trips.join(
            lookup, _category_label(category_expr) == F.col(key_col), "left"
        )
        score += F.coalesce(effect_col, F.lit(0.0))
    if spec.bounds:
        lower_bound, upper_bound = map(F.lit, spec.bounds)
        return trips.withColumn(
            spec.prediction, F.greatest(lower_bound, F.least(upper_bound, F.exp(score)))
        )
    return trips.withColumn(spec.prediction, 1 / (1 + F.exp(-score)))


def _category_label(category_expr: str) -> Column:
    """Cast a categorical value to a string, wrapped in brackets because MLlib rejects empty labels."""
    return F.expr(f"concat('[', CAST({category_expr} AS STRING), ']')")


def _aggregate_cells(spec: ModelSpec, trips: DataFrame) -> DataFrame:
    """Return each cell's categories, mean numeric features, mean ``label`` and trip count as ``weight``."""
    features = {name: _category_label(expr) for name, expr in spec.categories.items()}
    features |= {name: F.expr(expr) for name, expr in spec.numbers.items()}
    group_keys = [
        *spec.categories,
        *(F.floor(F.col(name) / _CELL_WIDTH) for name in spec.numbers),
    ]
    if spec.bounds:
        label = F.ln(spec.target)
    else:
        group_keys = [*group_keys, spec.target]
        label = F.col(spec.target).cast("double")
    means = (F.avg(name).alias(name) for name in spec.numbers)
    return (
        trips.withColumns(features)
        .groupBy(*group_keys)
        .agg(*means, F.avg(label).alias("label"), F.count("*").alias("weight"))
        .select(*features, "label", "weight")
    )
