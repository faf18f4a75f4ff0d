"""Ride and driver feed definitions, with readers for archives, file-based topics and Kafka."""
