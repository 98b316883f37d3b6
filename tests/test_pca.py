"""Principal components against NumPy, and the laws of the projection."""

from __future__ import annotations

import numpy as np
import pytest

from cadence.functions.columns import feature_columns
from cadence.plans import training_jobs
from cadence.sources import tables
from tests.conftest import sf_dir


def test_fit_on_training_rows_only(spark):
    """Variance shares of the tracks scored out of fold, against NumPy."""
    folder = sf_dir("sf0.001")
    ids = {r.track_id for r in tables.track_scores(spark, folder).where("split = 'cv'").collect()} - {None}
    rows = [r.asDict() for r in tables.track_features(spark, folder).collect() if r.track_id in ids]
    values = np.array([[r[c] for c in r if c.startswith("feat_")] for r in rows])
    spread = np.sort(np.linalg.eigvalsh(np.cov(values.T)))[::-1]
    found = training_jobs.pca_training_fit(spark, folder).orderBy("component").collect()
    assert {r.training_rows for r in found} == {len(rows)}
    assert np.allclose([r.variance_ratio for r in found], spread[:8] / spread.sum())
