"""Entry points that train each model on an input directory. Persisted models use a temporary warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hailhouse.models import anomalies, clusters, forecast, rate_card, specs
from hailhouse.models.supervised import train_and_score
from hailhouse.sources import inputs
from hailhouse.warehouse import Warehouse
from hailhouse.warehouse.adhoc import zones

# Train/test cutoff: models are trained on trips before this date and evaluated on the rest of the month.
LAST_WEEK = date(2026, 1, 25)


def fare_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's flat charge, price per mile and price per minute from its trips."""
    return rate_card.rate_cards(inputs.trips(spark, data_dir))


def hourly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's fares with its own rate card, by hour and day type."""
    return rate_card.price_index(inputs.trips(spark, data_dir))


def fare_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK
) -> DataFrame:
    """Predict the base fare for trips on or after the cutoff, training on earlier trips."""
    return train_and_score(
        Warehouse.temporary(spark),
        specs.FARE_MODEL,
        inputs.trips(spark, data_dir),
        cutoff,
    )


def trip_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK
) -> DataFrame:
    """Predict the duration expected at pickup for trips on or after the cutoff."""
    return train_and_score(
        Warehouse.temporary(spark),
        specs.TRIP_TIME_MODEL,
        inputs.trips(spark, data_dir),
        cutoff,
    )


def tip_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK
) -> DataFrame:
    """Predict the tip probability for trips on or after the cutoff."""
    trips = specs.with_tipped(inputs.trips(spark, data_dir))
    return train_and_score(Warehouse.temporary(spark), specs.TIP_MODEL, trips, cutoff)


def demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = LAST_WEEK
) -> DataFrame:
    """Forecast one week of hourly pickups per zone from the preceding weeks, alongside the actuals."""
    trips = inputs.trips(spark, data_dir)
    dim_zone = zones(spark, data_dir)
    return forecast.store_forecast(
        Warehouse.temporary(spark), trips, dim_zone, first_day
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their daily pickup profile."""
    return clusters.cluster_zones(inputs.trips(spark, data_dir), zones(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's anomaly score from its combination of distance, duration, wait, fare and pay."""
    return anomalies.anomaly_scores(inputs.trips(spark, data_dir))
