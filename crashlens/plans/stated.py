"""The ten crash questions as they are worded ("stated").

Where the coded analyses pair every vehicle with every person of a crash,
these match people to their own vehicle on the unit key (CRASH_ID, UNIT_NBR)
and count distinct crashes, vehicles or people.  The unit key, person key and
person type columns are therefore required; they are named in
``REQUIRED_COLUMNS`` and a missing one fails before any work starts.

Distinct counts are ``groupBy`` aggregates and the "own vehicle" matches are
left-semi or left-anti joins, so no row is multiplied and no hot crash is
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.labels import (
    any_contains, any_of, contains_word, first_digits_int, is_known, licensed, not_in_labels,
)
from crashlens.operators.joins import join_count
from crashlens.operators.ranking import rank_slice, top_by
from crashlens.plans.coded import (
    BODY_STYLE_SENTINELS, ETHNICITY_SENTINELS, INSURED, _style_winner, top_colours,
)
from crashlens.plans.common import Analysis, tables
from crashlens.sources.tables import require_columns

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]

# Person types that count as the driver of a unit.
DRIVER_TYPES = ["DRIVER"]

# Columns the stated readings need beyond those of the coded ones.
REQUIRED_COLUMNS = {
    "units": ["UNIT_NBR"],
    "primary_person": ["UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID"],
    "charges": ["UNIT_NBR", "PRSN_NBR"],
}


def check_stated_columns(**frames: DataFrame) -> None:
    """Fail naming the first missing column that the stated readings need."""
    for name, df in frames.items():
        require_columns(df, REQUIRED_COLUMNS.get(name, []), name)


def _driver(person: DataFrame, driver_types=DRIVER_TYPES):
    return person.filter(F.col("PRSN_TYPE_ID").isin(list(driver_types)))


def male_fatality_crashes(person: DataFrame, min_killed: int = 2) -> Analysis:
    """Crashes in which more than ``min_killed`` distinct men were killed."""
    killed = person.filter((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")) \
        .select(*PERSON_KEY).distinct()
    crashes = killed.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > min_killed)
    out = crashes.agg(F.count(F.lit(1)).alias("crash_count"))
    return Analysis(out, out)


def two_wheelers(units: DataFrame, charges: DataFrame, text: str = "MOTORCYCLE") -> Analysis:
    """Distinct motorcycle units that have a charge on the same unit."""
    bikes = units.filter(F.col("VEH_BODY_STYL_ID").contains(text)).select(*UNIT_KEY).distinct()
    booked = bikes.join(charges.select(*UNIT_KEY), UNIT_KEY, "left_semi")
    out = booked.agg(F.count(F.lit(1)).alias("vehicle_count"))
    return Analysis(out, out)


def fatal_no_airbag_makes(units: DataFrame, person: DataFrame, k: int = 5,
                          car_word: str = "CAR") -> Analysis:
    """Top makes of cars whose own driver was killed with the airbag not deployed."""
    dead_drivers = _driver(person).filter((F.col("PRSN_INJRY_SEV_ID") == "KILLED")
                                          & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED"))
    cars = units.filter(is_known("VEH_MAKE_ID") & contains_word("VEH_BODY_STYL_ID", car_word)) \
        .select(*UNIT_KEY, "VEH_MAKE_ID")
    hit = cars.join(dead_drivers.select(*UNIT_KEY), UNIT_KEY, "left_semi").distinct()
    counts = hit.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("vehicle_count"))
    top = top_by(counts, "vehicle_count", ["VEH_MAKE_ID"], k)
    return Analysis(top, top)


def licensed_hit_and_run(units: DataFrame, person: DataFrame) -> Analysis:
    """Hit-and-run vehicles whose own driver held a valid licence."""
    hnr = units.filter(F.col("VEH_HNR_FL") == "Y").select(*UNIT_KEY).distinct()
    lic = _driver(person).filter(licensed()).select(*UNIT_KEY)
    out = hnr.join(lic, UNIT_KEY, "left_semi").agg(F.count(F.lit(1)).alias("vehicle_count"))
    return Analysis(out, out)


def states_without_females(person: DataFrame) -> Analysis:
    """The licence state with the most crashes that involved no female person."""
    female = person.filter(F.col("PRSN_GNDR_ID") == "FEMALE").select("CRASH_ID").distinct()
    rest = person.join(female, "CRASH_ID", "left_anti").filter(is_known("DRVR_LIC_STATE_ID"))
    per_state = rest.select("CRASH_ID", "DRVR_LIC_STATE_ID").distinct() \
        .groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("crash_count"))
    top = top_by(per_state, "crash_count", ["DRVR_LIC_STATE_ID"], 1)
    return Analysis(top, top)


def casualty_make_ranks(units: DataFrame, first: int = 3, last: int = 5) -> Analysis:
    """Makes ranked ``first`` to ``last`` by injuries plus deaths, a missing count taken as 0."""
    rows = units.filter(is_known("VEH_MAKE_ID"))
    term = F.coalesce(F.col("TOT_INJRY_CNT").cast("bigint"), F.lit(0)) \
        + F.coalesce(F.col("DEATH_CNT").cast("bigint"), F.lit(0))
    out = rank_slice(rows, "VEH_MAKE_ID", term, first, last, name="TOT_CASUALTIES_CNT_AGG")
    return Analysis(out, out)


def body_style_ethnicity(units: DataFrame, person: DataFrame) -> Analysis:
    """Per body style, the most common ethnic group among the people of its vehicles."""
    styles = units.filter(not_in_labels("VEH_BODY_STYL_ID", BODY_STYLE_SENTINELS)) \
        .select(*UNIT_KEY, "VEH_BODY_STYL_ID")
    groups = person.filter(not_in_labels("PRSN_ETHNICITY_ID", ETHNICITY_SENTINELS)) \
        .select(*UNIT_KEY, "PRSN_ETHNICITY_ID")
    out = _style_winner(styles, groups, UNIT_KEY)
    return Analysis(out, out)


def _cars(units: DataFrame, cars_only: bool, car_word: str = "CAR") -> DataFrame:
    return units.filter(contains_word("VEH_BODY_STYL_ID", car_word)) if cars_only else units


def alcohol_zip_codes(units: DataFrame, person: DataFrame, k: int = 5, cars_only: bool = False) -> Analysis:
    """Top driver ZIP codes by crashes where the driver's own vehicle lists alcohol.

    ``cars_only`` restricts the vehicles to cars, as the question's wording
    ("among the crashed cars") suggests; by default every unit counts.
    """
    drunk = _cars(units, cars_only).filter(any_contains(["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"], "ALCOHOL")) \
        .select(*UNIT_KEY)
    drivers = _driver(person).filter(is_known("DRVR_ZIP")).select(*UNIT_KEY, "DRVR_ZIP")
    hits = drivers.join(drunk, UNIT_KEY, "left_semi").select("CRASH_ID", "DRVR_ZIP").distinct()
    counts = hits.groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("crash_count"))
    top = top_by(counts, "crash_count", ["DRVR_ZIP"], k)
    return Analysis(top, top)


def insured_severe_damage(damages: DataFrame, units: DataFrame, level: int = 4,
                          cars_only: bool = False) -> Analysis:
    """Distinct crashes with an insured unit damaged above ``level`` and no damaged property.

    ``cars_only`` counts insured cars only, as the question's wording suggests.
    """
    severe = _cars(units, cars_only).filter((F.col("FIN_RESP_TYPE_ID") == INSURED)
                          & any_of([first_digits_int("VEH_DMAG_SCL_1_ID") > level,
                                    first_digits_int("VEH_DMAG_SCL_2_ID") > level])).select("CRASH_ID")
    property_hit = damages.filter(F.col("DAMAGED_PROPERTY").isNotNull()
                                  & (F.col("DAMAGED_PROPERTY") != "NONE")).select("CRASH_ID")
    crashes = severe.join(property_hit, "CRASH_ID", "left_anti").distinct()
    out = crashes.agg(F.count(F.lit(1)).alias("crash_count"))
    return Analysis(out, out)


def top_offence_states(charges: DataFrame, units: DataFrame, k: int = 25) -> DataFrame:
    """The k known plate states with most charges rows joined to their units."""
    known = units.filter(is_known("VEH_LIC_STATE_ID")).select(*UNIT_KEY, "VEH_LIC_STATE_ID")
    counts = join_count([charges.select(*UNIT_KEY), known], UNIT_KEY, by=["VEH_LIC_STATE_ID"], name="n")
    return top_by(counts, "n", ["VEH_LIC_STATE_ID"], k).select("VEH_LIC_STATE_ID")


def speeding_makes(charges: DataFrame, person: DataFrame, units: DataFrame, k: int = 5,
                   states: int = 25, colours: int = 10, cars_only: bool = False) -> Analysis:
    """Top makes of vehicles whose licensed driver was charged with speeding, in top colours
    and top offence states.

    ``cars_only`` counts cars only among the vehicles ranked, as the question's
    wording suggests; the state and colour lists are taken from all units.
    """
    state_list = top_offence_states(charges, units, states)
    colour_list = top_colours(units, colours)
    veh = _cars(units, cars_only).filter(is_known("VEH_MAKE_ID")) \
        .join(F.broadcast(state_list), "VEH_LIC_STATE_ID", "left_semi") \
        .join(F.broadcast(colour_list), "VEH_COLOR_ID", "left_semi") \
        .select(*UNIT_KEY, "VEH_MAKE_ID")
    speeders = person.filter(licensed()).select(*PERSON_KEY) \
        .join(charges.filter(F.col("CHARGE").contains("SPEED")).select(*PERSON_KEY), PERSON_KEY, "left_semi")
    hit = veh.join(speeders.select(*UNIT_KEY), UNIT_KEY, "left_semi").distinct()
    counts = hit.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("vehicle_count"))
    top = top_by(counts, "vehicle_count", ["VEH_MAKE_ID"], k)
    return Analysis(top, top)


# ---------------------------------------------------------------- jobs

def male_fatality_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of crashes in which more than two men were killed."""
    return male_fatality_crashes(tables(spark, data_dir).primary_person).answer


def two_wheelers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct motorcycle units with a charge on the unit."""
    t = tables(spark, data_dir)
    return two_wheelers(t.units, t.charges).answer


def fatal_no_airbag_makes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makes of cars whose driver died with the airbag not deployed."""
    t = tables(spark, data_dir)
    return fatal_no_airbag_makes(t.units, t.primary_person).answer


def licensed_hit_and_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of hit-and-run vehicles whose own driver held a valid licence."""
    t = tables(spark, data_dir)
    return licensed_hit_and_run(t.units, t.primary_person).answer


def states_without_females_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence state with the most crashes involving no female."""
    return states_without_females(tables(spark, data_dir).primary_person).answer


def casualty_make_ranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes ranked 3 to 5 by injuries plus deaths, missing counts as zero."""
    return casualty_make_ranks(tables(spark, data_dir).units).answer


def body_style_ethnicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ethnic group among the people of each body style's vehicles."""
    t = tables(spark, data_dir)
    return body_style_ethnicity(t.units, t.primary_person).answer


def alcohol_zip_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five driver ZIP codes by crashes with alcohol in the driver's car."""
    t = tables(spark, data_dir)
    return alcohol_zip_codes(t.units, t.primary_person).answer


def insured_severe_damage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct insured, severely damaged crashes without damaged property."""
    t = tables(spark, data_dir)
    return insured_severe_damage(t.damages, t.units).answer


def speeding_makes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makes of licensed speeding drivers' vehicles in top colours and states."""
    t = tables(spark, data_dir)
    return speeding_makes(t.charges, t.primary_person, t.units).answer

