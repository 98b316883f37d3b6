"""DataFrame operators: cleaning, audits, features, statistics, sampling, PCA, models, metrics, ranking."""
