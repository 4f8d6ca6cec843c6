"""Report queries that run against an input directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hailhouse.reports import demand, fleet, network, places, providers, routes, service
from hailhouse.sources import inputs
from hailhouse.warehouse.adhoc import zones


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day, provider and pickup borough, with all subtotals."""
    return providers.build_revenue_cube(
        inputs.trips(spark, data_dir), zones(spark, data_dir)
    )


def provider_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's daily trip share and rank."""
    return providers.compute_daily_market_share(inputs.trips(spark, data_dir))


def driver_pay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver pay per mile, per hour and as a share of the fare, by provider and hour of day."""
    return providers.compute_pay_rates(inputs.trips(spark, data_dir))


def shared_ride_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shared ride requests and matches by provider and hour of day."""
    return providers.summarize_shared_rides(inputs.trips(spark, data_dir))


def dispatch_base_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, takeovers, and approach and boarding times per dispatching base."""
    return providers.build_base_scorecard(inputs.trips(spark, data_dir))


def zone_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact wait time percentiles per zone for peak and off-peak hours."""
    return service.compute_wait_percentiles(inputs.trips(spark, data_dir))


def accessible_service_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wait times for wheelchair-accessible vehicle requests and all other trips, by borough."""
    return service.compute_accessibility_gap(
        inputs.trips(spark, data_dir), zones(spark, data_dir)
    )


def demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trips per zone with a 7-day moving average, week-over-week ratio and month-to-date total."""
    return demand.compute_daily_trend(inputs.trips(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 zone-hours whose pickups most exceed the median for that zone and time."""
    return demand.find_demand_spikes(inputs.trips(spark, data_dir))


def zone_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled hourly time series of pickups, dropoffs and net vehicle inflow for every zone."""
    return demand.compute_hourly_flow(
        inputs.trips(spark, data_dir), zones(spark, data_dir)
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per provider and hour."""
    return demand.compute_peak_concurrency(inputs.trips(spark, data_dir))


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, fares and uncollected fees per airport, direction and hour of day."""
    return places.summarize_airport_traffic(inputs.trips(spark, data_dir))


def zone_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's trip share and average speed between the archived and current trip files."""
    return places.compare_year_over_year(
        inputs.read_archive(spark, data_dir), inputs.trips(spark, data_dir)
    )


def approx_trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance, duration and fare percentiles per zone and citywide."""
    return places.estimate_percentiles(inputs.trips(spark, data_dir))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, mean distance, and median and p90 travel time per origin-destination pair."""
    return routes.build_origin_destination_matrix(inputs.trips(spark, data_dir))


def top_routes_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three destinations per pickup zone and period of day."""
    return routes.find_top_destinations(inputs.trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.1% of all trips."""
    return routes.find_frequent_routes(inputs.trips(spark, data_dir))


def zone_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over the trip-weighted route graph."""
    return network.compute_zone_pagerank(
        inputs.trips(spark, data_dir), zones(spark, data_dir)
    )


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest travel times between zones from the median durations of observed routes."""
    return network.compute_shortest_travel_times(
        inputs.trips(spark, data_dir), zones(spark, data_dir)
    )


def zone_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas by their most common destinations."""
    return network.find_service_areas(
        inputs.trips(spark, data_dir), zones(spark, data_dir)
    )


def next_request_gaps(
    spark: SparkSession, data_dir: str, max_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Summarize the time from a dropoff to the provider's next request in that zone, by hour of day."""
    return fleet.compute_request_gaps(inputs.trips(spark, data_dir), max_gap)


def pooling_potential(
    spark: SparkSession, data_dir: str, max_apart: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Count trips per route that could have been pooled with another trip starting within ``max_apart``."""
    return fleet.count_poolable_trips(inputs.trips(spark, data_dir), max_apart)
