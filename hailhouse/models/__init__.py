"""Statistical models for trip prices, durations, tips, demand, zone clustering and anomaly detection."""
