"""Structured Streaming drivers of the warehouse load and the report refreshes."""
