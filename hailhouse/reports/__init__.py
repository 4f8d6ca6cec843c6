"""Reports that supplement the nine views, covering providers, service levels, demand, routes and the zone network.

Each report starts with a map-side aggregation. Windows and joins run on the aggregated data, so
they scale with the number of zones, providers and hours rather than the number of trips.
"""
