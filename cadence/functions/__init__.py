"""Column expressions: parsing, validity, labels, hashing and t-test p-values."""

from cadence.functions.columns import (
    any_missing,
    engagement_score,
    feature_columns,
    in_valid_range,
    is_missing,
    is_whole_number,
    liked_label,
    parse_whole_number,
    seeded_hash,
    strip_prefix,
    tempo_bucket,
)

__all__ = [
    "any_missing",
    "engagement_score",
    "feature_columns",
    "in_valid_range",
    "is_missing",
    "is_whole_number",
    "liked_label",
    "parse_whole_number",
    "seeded_hash",
    "strip_prefix",
    "tempo_bucket",
]
