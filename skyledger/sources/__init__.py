"""Data sources: run requests, API calls, their responses, and Parquet extracts."""
