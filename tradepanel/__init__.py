"""Market price analytics on Spark.

Hourly quotes of a traded-item market are ingested from landed JSON payloads
into an append-only Parquet store, cleaned into a regular per-item panel
(liquidity and coverage filters, outlier removal, gap filling, resampling),
explored, clustered by shape under dynamic time warping and used to backtest
a baseline forecast.  Every step is a DataFrame -> DataFrame function so
Catalyst sees one plan from the scan to the result.
"""

__version__ = "0.1.0"
