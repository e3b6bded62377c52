"""DataFrame transformations. Cities are always handled as a column, never in a driver-side loop.

A city can be polled at any number of points, so the data may be heavily skewed by city. Raw rows are therefore
first reduced with map-side partial aggregation. Windows partition by city only after that, when the row count
per city is bounded by the date range rather than the input size.

- Silver and gold tables and their reports: `rollups`, `scored_forecast`, `reports`, `alerts`.
- Hourly time series: `settling`, used by `observations`, `outlook` and `verification`.
- Audits: `quality`, `profiling`, `sketches`, `monitoring`, `changes`.
- Geospatial: `neighbours`, `polling`, `stations`, `trilateration`.
- Shared utilities: `selection`, `grouping`, `joins`, `grid`, `components`.
"""
