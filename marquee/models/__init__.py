"""Revenue models on Spark ML: pipelines, fold evaluation, tuning, scoring and explanations."""
