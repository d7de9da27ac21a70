"""Structured Streaming jobs: landing a topic, flattening landed files, and the
retail KPI streams, plus supervision of concurrently running queries."""
