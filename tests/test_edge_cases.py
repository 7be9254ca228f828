"""Hand-made cases for the quirks of each analysis, under both readings.

All rows here are made up for the tests; columns not named in a case hold
values that pass the analysis's other filters.
"""

import pytest

from crashlens.operators.ranking import top_groups
from crashlens.plans import coded, stated

UNIT_DEFAULTS = dict(CRASH_ID=1, UNIT_NBR=1, VEH_BODY_STYL_ID="CAR, 4-DOOR", VEH_MAKE_ID="M", VEH_COLOR_ID="BLK",
                     VEH_LIC_STATE_ID="TX", VEH_HNR_FL="N", CONTRIB_FACTR_1_ID="NONE", CONTRIB_FACTR_2_ID="NONE",
                     VEH_DMAG_SCL_1_ID="NA", VEH_DMAG_SCL_2_ID="NA", FIN_RESP_TYPE_ID="NA",
                     TOT_INJRY_CNT=0, DEATH_CNT=0)
UNIT_SCHEMA = ("CRASH_ID bigint, UNIT_NBR int, VEH_BODY_STYL_ID string, VEH_MAKE_ID string, VEH_COLOR_ID string, "
               "VEH_LIC_STATE_ID string, VEH_HNR_FL string, CONTRIB_FACTR_1_ID string, CONTRIB_FACTR_2_ID string, "
               "VEH_DMAG_SCL_1_ID string, VEH_DMAG_SCL_2_ID string, FIN_RESP_TYPE_ID string, TOT_INJRY_CNT int, "
               "DEATH_CNT int")
PERSON_DEFAULTS = dict(CRASH_ID=1, UNIT_NBR=1, PRSN_NBR=1, PRSN_TYPE_ID="DRIVER", PRSN_GNDR_ID="MALE",
                       PRSN_INJRY_SEV_ID="NOT INJURED", PRSN_AIRBAG_ID="DEPLOYED", PRSN_ETHNICITY_ID="GROUP_A",
                       DEATH_CNT=0, DRVR_LIC_TYPE_ID="DRIVER LICENSE", DRVR_LIC_STATE_ID="TX", DRVR_ZIP="75001")
PERSON_SCHEMA = ("CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, PRSN_TYPE_ID string, PRSN_GNDR_ID string, "
                 "PRSN_INJRY_SEV_ID string, PRSN_AIRBAG_ID string, PRSN_ETHNICITY_ID string, DEATH_CNT int, "
                 "DRVR_LIC_TYPE_ID string, DRVR_LIC_STATE_ID string, DRVR_ZIP string")
CHARGE_SCHEMA = "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, CHARGE string"
DAMAGE_SCHEMA = "CRASH_ID bigint, DAMAGED_PROPERTY string"


def _frame(spark, defaults, schema, rows):
    names = [f.split()[0] for f in schema.split(", ")]
    return spark.createDataFrame([tuple({**defaults, **r}[n] for n in names) for r in rows], schema)


@pytest.fixture
def build(spark):
    class Build:
        def units(self, *rows):
            return _frame(spark, UNIT_DEFAULTS, UNIT_SCHEMA, rows)

        def person(self, *rows):
            return _frame(spark, PERSON_DEFAULTS, PERSON_SCHEMA, rows)

        def charges(self, *rows):
            return spark.createDataFrame(rows, CHARGE_SCHEMA)

        def damages(self, *rows):
            return spark.createDataFrame(rows, DAMAGE_SCHEMA)
    return Build()


def one(df):
    return df.first()[0]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a1_men_killed(build):
    three = build.person(*[dict(PRSN_NBR=i, PRSN_INJRY_SEV_ID="KILLED", DEATH_CNT=1) for i in (1, 2, 3)])
    assert one(coded.male_fatality_crashes(three).answer) == 0
    assert one(stated.male_fatality_crashes(three).answer) == 1
    single = build.person(dict(PRSN_INJRY_SEV_ID="KILLED", DEATH_CNT=3))
    assert one(coded.male_fatality_crashes(single).answer) == 1
    assert one(stated.male_fatality_crashes(single).answer) == 0


def test_a2_two_wheelers(build):
    units = build.units(dict(UNIT_NBR=1, VEH_BODY_STYL_ID="MOTORCYCLE"),
                        dict(UNIT_NBR=2, VEH_BODY_STYL_ID="POLICE MOTORCYCLE"),
                        dict(UNIT_NBR=3, VEH_BODY_STYL_ID="motorcycle"), dict(UNIT_NBR=4, VEH_BODY_STYL_ID=None))
    charges = build.charges((1, 1, 1, "SPEEDING"))
    assert one(coded.two_wheelers(units).answer) == 2
    assert one(stated.two_wheelers(units, charges).answer) == 1


def test_a3_only_the_dead_drivers_car(build):
    units = build.units(dict(UNIT_NBR=1, VEH_MAKE_ID="X"), dict(UNIT_NBR=2, VEH_MAKE_ID="Y"))
    person = build.person(dict(UNIT_NBR=1, PRSN_INJRY_SEV_ID="KILLED", PRSN_AIRBAG_ID="NOT DEPLOYED"),
                          dict(UNIT_NBR=2))
    assert rows(coded.fatal_no_airbag_makes(units, person).answer) == [("X", 1), ("Y", 1)]
    assert rows(stated.fatal_no_airbag_makes(units, person).answer) == [("X", 1)]


def test_a4_licence_of_another_vehicle(build):
    units = build.units(dict(UNIT_NBR=1, VEH_HNR_FL="Y"), dict(UNIT_NBR=2), dict(UNIT_NBR=3))
    person = build.person(dict(UNIT_NBR=1, DRVR_LIC_TYPE_ID="UNLICENSED"), dict(UNIT_NBR=2), dict(UNIT_NBR=3))
    result = coded.licensed_hit_and_run(units, person)
    assert one(result.answer) == 2 and result.stored.count() == 2
    assert one(stated.licensed_hit_and_run(units, person).answer) == 0


def test_a5_crashes_with_a_woman(build):
    person = build.person(dict(CRASH_ID=1, PRSN_NBR=1, DRVR_LIC_STATE_ID="S"),
                          dict(CRASH_ID=1, PRSN_NBR=2, DRVR_LIC_STATE_ID="S"),
                          dict(CRASH_ID=1, PRSN_NBR=3, DRVR_LIC_STATE_ID="S", PRSN_GNDR_ID="FEMALE"),
                          dict(CRASH_ID=2, DRVR_LIC_STATE_ID="T"))
    assert [tuple(r) for r in coded.states_without_females(person).answer.collect()] == [("S", 2), ("T", 1)]
    assert rows(stated.states_without_females(person).answer) == [("T", 1)]


def test_a6_null_addends(build):
    units = build.units(*[dict(UNIT_NBR=i, VEH_MAKE_ID=m, TOT_INJRY_CNT=inj, DEATH_CNT=dead)
                          for i, (m, inj, dead) in enumerate([("V", 9, 0), ("W", 8, 0), ("X", 7, None),
                                                              ("Y", 2, 0), ("Z", 1, 0)])])
    got = [tuple(r) for r in coded.casualty_make_ranks(units).answer.orderBy("rank").collect()]
    assert got == [("Y", 2, 3), ("Z", 1, 4), ("X", None, 5)]
    got = [tuple(r) for r in stated.casualty_make_ranks(units).answer.orderBy("rank").collect()]
    assert got == [("X", 7, 3), ("Y", 2, 4), ("Z", 1, 5)]
    two = units.filter("VEH_MAKE_ID IN ('V', 'W')")
    assert coded.casualty_make_ranks(two).answer.count() == 0
    assert stated.casualty_make_ranks(two).answer.count() == 0


def test_a7_people_of_other_vehicles(build):
    units = build.units(dict(UNIT_NBR=1, VEH_BODY_STYL_ID="CAR"), dict(UNIT_NBR=2, VEH_BODY_STYL_ID="TRUCK"))
    person = build.person(dict(UNIT_NBR=1, PRSN_ETHNICITY_ID="G"), dict(UNIT_NBR=2, PRSN_NBR=1, PRSN_ETHNICITY_ID="H"),
                          dict(UNIT_NBR=2, PRSN_NBR=2, PRSN_ETHNICITY_ID="H"))
    assert rows(coded.body_style_ethnicity(units, person).answer) == [("CAR", "H"), ("TRUCK", "H")]
    assert rows(stated.body_style_ethnicity(units, person).answer) == [("CAR", "G"), ("TRUCK", "H")]


def test_a7_other_label_spacing(build):
    units = build.units(dict(UNIT_NBR=1, VEH_BODY_STYL_ID="OTHER  (EXPLAIN IN NARRATIVE)"),
                        dict(UNIT_NBR=2, VEH_BODY_STYL_ID="OTHER (EXPLAIN IN NARRATIVE)"))
    person = build.person(dict(UNIT_NBR=1), dict(UNIT_NBR=2))
    for reading in (coded, stated):
        assert [r[0] for r in reading.body_style_ethnicity(units, person).answer.collect()] == \
            ["OTHER (EXPLAIN IN NARRATIVE)"]


def test_a8_sober_drivers_zip(build):
    units = build.units(dict(UNIT_NBR=1, CONTRIB_FACTR_1_ID="ALCOHOL", CONTRIB_FACTR_2_ID="UNDER INFLUENCE - ALCOHOL"),
                        dict(UNIT_NBR=2))
    person = build.person(dict(UNIT_NBR=1, DRVR_ZIP="01234"), dict(UNIT_NBR=2, DRVR_ZIP="75001"))
    assert rows(coded.alcohol_zip_codes(units, person).answer) == [("01234", 1), ("75001", 1)]
    assert rows(stated.alcohol_zip_codes(units, person).answer) == [("01234", 1)]


def test_a9_damage_levels(build):
    insured = "PROOF OF LIABILITY INSURANCE"
    units = build.units(dict(VEH_DMAG_SCL_1_ID="5", FIN_RESP_TYPE_ID=insured))
    damages = build.damages((1, "NONE"), (1, "NONE"))
    assert coded.insured_severe_damage(damages, units).answer.count() == 2
    assert one(stated.insured_severe_damage(damages, units).answer) == 1

    units = build.units(dict(CRASH_ID=1, VEH_DMAG_SCL_1_ID="DAMAGED 6", FIN_RESP_TYPE_ID=insured),
                        dict(CRASH_ID=2, VEH_DMAG_SCL_1_ID="5", FIN_RESP_TYPE_ID=insured))
    damages = build.damages((1, "NONE"))
    assert coded.insured_severe_damage(damages, units).answer.count() == 0
    assert one(stated.insured_severe_damage(damages, units).answer) == 2

    units = build.units(dict(VEH_DMAG_SCL_1_ID="4", VEH_DMAG_SCL_2_ID="4", FIN_RESP_TYPE_ID=insured))
    assert coded.insured_severe_damage(damages, units).answer.count() == 0
    assert one(stated.insured_severe_damage(damages, units).answer) == 0


def test_a10_state_lists(build):
    units = build.units(dict(VEH_MAKE_ID="X", VEH_LIC_STATE_ID="TX"))
    person = build.person(dict())
    charges = build.charges((1, 1, 1, "SPEEDING"))
    assert coded.speeding_makes(charges, person, units).answer.count() == 0
    assert rows(stated.speeding_makes(charges, person, units).answer) == [("X", 1)]

    units = build.units(dict(UNIT_NBR=1, VEH_MAKE_ID="X", VEH_LIC_STATE_ID="98"),
                        dict(UNIT_NBR=2, VEH_MAKE_ID="X", VEH_LIC_STATE_ID="98"))
    person = build.person(dict(UNIT_NBR=1), dict(UNIT_NBR=2))
    charges = build.charges((1, 1, 1, "SPEEDING"), (1, 1, 1, "UNSAFE SPEED"))
    assert rows(coded.speeding_makes(charges, person, units).answer) == [("X", 8)]
    assert rows(stated.speeding_makes(charges, person, units).answer) == [("X", 1)]


def test_top_k_ties_take_smallest_keys(spark):
    df = spark.createDataFrame([(k,) for k in "fedcba"], "k string")
    assert [r[0] for r in top_groups(df, "k", 5).collect()] == list("abcde")


def test_empty_tables(build):
    units, person = build.units().limit(0), build.person().limit(0)
    charges, damages = build.charges(), build.damages()
    for reading in (coded, stated):
        assert one(reading.male_fatality_crashes(person).answer) == 0
        assert one(reading.licensed_hit_and_run(units, person).answer) == 0
        assert reading.fatal_no_airbag_makes(units, person).answer.count() == 0
        assert reading.casualty_make_ranks(units).answer.count() == 0
        assert reading.body_style_ethnicity(units, person).answer.count() == 0
        assert reading.alcohol_zip_codes(units, person).answer.count() == 0
        assert reading.speeding_makes(charges, person, units).answer.count() == 0
        assert reading.states_without_females(person).answer.count() == 0
    assert one(coded.two_wheelers(units).answer) == 0
    assert one(stated.two_wheelers(units, charges).answer) == 0
    assert coded.insured_severe_damage(damages, units).answer.count() == 0
    assert one(stated.insured_severe_damage(damages, units).answer) == 0


def test_hot_crash_is_counted_without_pairs(spark, build):
    # One made-up crash holds most rows: 3,000 vehicles and 3,000 people (9 M pairs if joined).
    units = spark.range(3000).selectExpr("1L AS CRASH_ID", "CAST(id AS INT) AS UNIT_NBR",
                                         "IF(id % 3 = 0, 'X', 'Y') AS VEH_MAKE_ID", "'Y' AS VEH_HNR_FL")
    person = spark.range(3000).selectExpr("1L AS CRASH_ID", "CAST(id AS INT) AS UNIT_NBR", "1 AS PRSN_NBR",
                                          "IF(id % 2 = 0, 'KILLED', 'NOT INJURED') AS PRSN_INJRY_SEV_ID",
                                          "'NOT DEPLOYED' AS PRSN_AIRBAG_ID",
                                          "'DRIVER LICENSE' AS DRVR_LIC_TYPE_ID")
    extra_units = build.units(dict(CRASH_ID=2, VEH_MAKE_ID="X")).select(units.columns)
    extra_person = build.person(dict(CRASH_ID=2, PRSN_INJRY_SEV_ID="KILLED", PRSN_AIRBAG_ID="NOT DEPLOYED")) \
        .select(person.columns)
    units, person = units.unionByName(extra_units), person.unionByName(extra_person)
    got = dict(tuple(r) for r in coded.fatal_no_airbag_makes(units, person).answer.collect())
    assert got == {"X": 1000 * 1500 + 1, "Y": 2000 * 1500}
    assert one(coded.licensed_hit_and_run(units, person).answer) == 3000 * 3000


def test_stated_cars_only_switch(build):
    units = build.units(dict(UNIT_NBR=1, VEH_BODY_STYL_ID="TRUCK", CONTRIB_FACTR_1_ID="ALCOHOL",
                             VEH_DMAG_SCL_1_ID="DAMAGED 6", FIN_RESP_TYPE_ID="PROOF OF LIABILITY INSURANCE"))
    person = build.person(dict(UNIT_NBR=1, DRVR_ZIP="01234"))
    damages = build.damages()
    assert rows(stated.alcohol_zip_codes(units, person).answer) == [("01234", 1)]
    assert rows(stated.alcohol_zip_codes(units, person, cars_only=True).answer) == []
    assert one(stated.insured_severe_damage(damages, units).answer) == 1
    assert one(stated.insured_severe_damage(damages, units, cars_only=True).answer) == 0
    charges = build.charges((1, 1, 1, "SPEEDING"))
    assert stated.speeding_makes(charges, person, units).answer.count() == 1
    assert stated.speeding_makes(charges, person, units, cars_only=True).answer.count() == 0
