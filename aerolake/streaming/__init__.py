"""Structured Streaming consumers of the reading stream, the landed raw readings and the metric
stream. Every query has its own checkpoint, so consumers progress, stop and restart independently,
and every sink is either Spark's exactly-once file sink or an idempotent batch writer."""
