"""churnlab: churn analytics on Spark.

Profiles customer tables, prepares model features, trains, tunes and evaluates
churn classifiers, and scores customers in batch or from streams. Every step is
a Spark DataFrame job or a ``pyspark.ml`` stage, so the same code runs on a
laptop and on a cluster.
"""

__version__ = "0.3.0"
