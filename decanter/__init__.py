"""decanter: a Spark-native loader for a retail-sales star schema.

Raw invoice lines arrive as CSV files.  decanter stages them as text, cleans
them, derives sales measures, keeps a calendar dimension and three type 2
slowly changing dimensions (store, item, vendor), appends a fact table, and
offers audits and reports over the result.  Every operator is a function of
DataFrames, so Catalyst plans the whole job and the work runs on executors.
"""

__version__ = "0.1.0"
