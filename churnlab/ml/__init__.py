"""pyspark.ml stages and pipelines for churn models."""
