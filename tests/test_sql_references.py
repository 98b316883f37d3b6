"""Every job with reference SQL matches DuckDB running that SQL over the same tables."""

from __future__ import annotations

import pytest

from cadence.operators import audit
from cadence.plans import  feature_jobs
from tests.conftest import assert_same_rows, duck, sf_dir


def test_validate_feature_table_matches_reference_sql(spark):
    folder = sf_dir("sf0.01")
    got = feature_jobs.validate_feature_table(spark, folder)
    assert_same_rows(got, duck(folder).execute(audit.VALIDATE_FEATURE_TABLE_SQL).fetchall())
