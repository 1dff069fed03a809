"""custrank: customer-value ranking on Spark.

Turns customer, account and transaction exports into point-in-time features
and future labels, trains value and propensity models with Spark ML, ranks
customers by expected value into 0-100 lead scores and classes, and builds
the evaluation, risk, portfolio, seasonality and exploration tables around
that ranking. All row-level work runs as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
