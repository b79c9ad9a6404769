"""recaudo: accounts-receivable analytics on Spark.

Audits a receivables ledger, derives a wide table with payment status, ageing
and account history, summarises recovery, trains and compares
probability-of-payment models with Spark ML, values every open balance as
expected recovery and value at risk, and publishes BI-ready tables.

Every public function takes and returns Spark DataFrames (or takes paths and
writes tables); the heavy work always runs inside Spark.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
