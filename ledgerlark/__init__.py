"""ledgerlark: order analytics for a procurement platform, on Spark.

Raw contractor, order and order-line feeds are cleaned into staging tables,
reconciled into an order fact, a contractor dimension and a metrics mart, and
reported on: revenue trends, regional order value, cohort retention, lapsed
accounts, point-in-time churn features and labels, data-quality checks and
job-health alarms. Every job is a DataFrame function or a Structured
Streaming query on stock Spark.
"""

__version__ = "0.1.0"
