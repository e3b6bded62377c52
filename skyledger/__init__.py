"""Skyledger: a weather and air-quality data lake on PySpark.

API responses are ingested into raw *bronze* tables, aggregated into daily *silver* tables and scored
into a *gold* forecast. A *snapshot* is the data ingested for one city from one feed on one day;
snapshots cover overlapping time ranges.
"""

__version__ = "0.1.0"
