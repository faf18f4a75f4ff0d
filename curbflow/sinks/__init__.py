"""Idempotent output sinks. Every write carries a load ID, so replaying a load is a no-op."""
