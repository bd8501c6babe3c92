"""Readers for the dumps and the feed, and Parquet/catalog sinks."""
