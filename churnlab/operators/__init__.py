"""DataFrame-to-DataFrame operators: snapshot, profiling, statistics, features,
sampling, metrics, text and reports."""
