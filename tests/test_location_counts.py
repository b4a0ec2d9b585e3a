"""Check the location report's non-null counts against the full locations table."""

import pytest

from rollbook.operators.keys import non_null_counts
from rollbook.plans.study import Study
from rollbook.stages.location import count_non_null_locations
from tests.support import rows


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_non_null_counts_from_spells_match_locations_table(spark, request, data):
    study = Study(spark, request.getfixturevalue(data))
    expected_df = non_null_counts(study.locations, by=["year"])
    actual_df = count_non_null_locations(study.spells, study.object_areas, study.years)
    assert actual_df.dtypes == expected_df.dtypes
    assert rows(actual_df) == rows(expected_df) != []
