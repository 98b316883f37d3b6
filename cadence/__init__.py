"""cadence: a Spark-native track-classification and recommendation toolkit.

The package turns a raw music catalogue into a standardised feature table,
tests which features separate liked from not-liked tracks, trains and
evaluates tree ensembles on principal components, and ranks predicted-liked
tracks by an engagement score. Every step is a DataFrame-to-DataFrame
operator that runs on a Spark cluster; nothing is collected except results
whose size is bounded by a parameter (feature counts, class counts, bins).

Modules:
  functions  column expressions (parsing, validity, Student's t p-values)
  sources    declared-schema readers, the CSV-line parser and file sinks
  operators  cleaning, audits, features, statistics, sampling, PCA,
             models, metrics and ranking
  plans      end-to-end pipelines and jobs bound to a data folder
  streaming  incremental catalogue upserts and per-file funnels
"""

__version__ = "0.1.0"
