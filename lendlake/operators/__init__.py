"""DataFrame-to-DataFrame operators: profiling, checks, schema, features,
metrics, models and explanations."""
