"""Payment analytics on Spark: ingest payments and exchange rates, maintain the daily mart.

Layers: RAW (messages landed verbatim), STAGING (typed payments and rates) and the daily mart
``global_metrics`` (USD turnover, payment count and active senders per day and currency).
"""

__version__ = "0.1.0"
