"""Defaults shared by the operators.

These are the catalogue's column names and the thresholds of the
classification job. Every operator takes them as keyword arguments, so
callers can override any of them.
"""

# The nine audio features, in model order.
AUDIO_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)

# The two derived features, appended after the audio features.
DERIVED_FEATURES = ("energy_dance_interaction", "tempo_bucket")

# All eleven model features, in model order.
MODEL_FEATURES = AUDIO_FEATURES + DERIVED_FEATURES

# Columns that must be present (non-NULL, non-NaN) for a row to be usable.
REQUIRED_COLUMNS = ("track_name", "popularity") + AUDIO_FEATURES

# Model input columns carry this prefix in the feature table.
FEATURE_PREFIX = "feat_"

# Label: liked when popularity is strictly above this value.
LIKED_THRESHOLD = 60

# Valid ranges: tempo above 0, loudness in [-60, 0], popularity in [0, 100].
TEMPO_MIN_EXCLUSIVE = 0.0
LOUDNESS_RANGE = (-60.0, 0.0)
POPULARITY_RANGE = (0, 100)

# Engagement score weights: popularity / 100, energy, danceability.
ENGAGEMENT_WEIGHTS = (0.5, 0.25, 0.25)

# Tempo bucket edges: below 90 is 0, below 130 is 1, otherwise 2.
TEMPO_EDGES = (90.0, 130.0)

# Training defaults.
SEED = 42
TEST_SHARE = 0.2
PCA_COMPONENTS = 8
CV_FOLDS = 5
SIGNIFICANCE_LEVEL = 0.05
DECISION_THRESHOLD = 0.5

# Model names as they appear in score tables.
RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"

# Order of preference when picking a model: boosted trees win a tie.
MODEL_PREFERENCE = (BOOSTED_TREES, RANDOM_FOREST)

# Ordering that picks one listing per track: earliest delivery first.
DELIVERY_ORDER = ("delivered_at", "source_file", "line_no")

# Columns of the recommendation list, in output order.
RECOMMENDATION_COLUMNS = (
    "track_name",
    "artists",
    "track_genre",
    "engagement_score",
    "like_probability",
    "popularity",
)

# Places used when ranking by engagement so float noise does not split ties.
ENGAGEMENT_ORDER_PLACES = 9
