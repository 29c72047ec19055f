"""tidemark: event-time analytics on Spark.

Trades become OHLCV candles with per-symbol watermarks and late-data output;
record logs, fetched web pages, retrieval corpora and agent message logs are
processed as table jobs.  Every job is a plain function from DataFrames (or a
table folder) to a DataFrame, so Catalyst plans the whole job.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run in Python workers (HTML parsing, EMA
# carries, vector blocks) are sent by value with each task, so executors do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
