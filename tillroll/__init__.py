"""Customer and transaction analytics on Spark.

Batch and streaming jobs over a customer register and a transaction log:
per-customer spending, country and age-band statistics, ranking reports,
data-quality checks, lenient and strict parsing of raw landed lines, and
the text report layouts downstream consumers read. Every job is a function
from DataFrames to a DataFrame, so Catalyst plans the whole query.
"""

__version__ = "0.1.0"
