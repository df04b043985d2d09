"""Each job with reference SQL returns exactly what that SQL returns."""

from __future__ import annotations

import pytest

from taxilake.plans import jobs
from taxilake.plans.reference_sql import QUERIES
from tests.conftest import assert_same_rows, data_dir

SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, scale):
    df = getattr(jobs, name)(spark, data_dir(scale))
    assert_same_rows(df, QUERIES[name], scale)
