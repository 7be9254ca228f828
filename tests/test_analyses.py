"""The ten crash analyses, coded and stated, against plain-SQL statements."""

import pytest

from crashlens.plans import coded, stated
from crashlens.plans.sql import load
from tests.oracle import assert_same

NAMES = ["male_fatality_crashes", "two_wheelers", "fatal_no_airbag_makes", "licensed_hit_and_run",
         "states_without_females", "casualty_make_ranks", "body_style_ethnicity", "alcohol_zip_codes",
         "insured_severe_damage", "speeding_makes"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stated_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(stated, f"{name}_job")(spark, data_dir)
    assert_same(df, data_dir, load(f"{name}_stated"))
