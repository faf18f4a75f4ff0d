"""Ride-hailing analytics on Spark: ingestion, surge pricing, zone demand and fleet reports."""
