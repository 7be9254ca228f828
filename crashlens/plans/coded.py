"""The ten crash analyses as the batch job has always computed them ("coded").

Several of them pair every vehicle with every person of the same crash, so a
vehicle is credited with people from other vehicles; that fan-out is part of
the established answer and is kept.  The pairs are counted without building
them (see ``crashlens.operators.joins``) unless the analysis stores the pairs
themselves.

Each analysis takes DataFrames and returns an :class:`Analysis`; each
``*_job`` function loads the tables from a folder, stores what the analysis
stores and returns the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.labels import any_contains, any_of, is_known, lenient_int, licensed, not_in_labels
from crashlens.operators.joins import join_count
from crashlens.operators.ranking import (
    count_groups, keep_most_frequent, most_frequent_values, rank_slice, sort_groups, top_by,
)
from crashlens.plans.common import Analysis, store, tables

# Body styles that carry no style information.
BODY_STYLE_SENTINELS = ["NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)"]
# Ethnic groups that carry no information.
ETHNICITY_SENTINELS = ["NA", "UNKNOWN"]
# The insurance proof type that counts as insured.
INSURED = "PROOF OF LIABILITY INSURANCE"

# The columns each table must have for the coded analyses.
ANALYSIS_COLUMNS = {
    "units": ["CRASH_ID", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID",
              "VEH_HNR_FL", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "VEH_DMAG_SCL_1_ID",
              "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID", "TOT_INJRY_CNT", "DEATH_CNT"],
    "primary_person": ["CRASH_ID", "PRSN_GNDR_ID", "DEATH_CNT", "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID",
                       "PRSN_ETHNICITY_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP"],
    "charges": ["CRASH_ID", "CHARGE"],
    "damages": ["CRASH_ID", "DAMAGED_PROPERTY"],
    "endorsements": [],
    "restrictions": [],
}


def _count_answer(df: DataFrame, name: str = "row_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def male_fatality_crashes(person: DataFrame, min_deaths: int = 2) -> Analysis:
    """Person rows of men with a death count above ``min_deaths``; their count."""
    rows = person.filter((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") > min_deaths))
    return Analysis(_count_answer(rows), rows, detail=True)


def two_wheelers(units: DataFrame, text: str = "MOTORCYCLE") -> Analysis:
    """Unit rows whose body style contains MOTORCYCLE; their count (charges not consulted)."""
    rows = units.filter(F.col("VEH_BODY_STYL_ID").contains(text))
    return Analysis(_count_answer(rows), rows, detail=True)


def fatal_no_airbag_makes(units: DataFrame, person: DataFrame, k: int = 5) -> Analysis:
    """Top makes by vehicle-person pairs of one crash with a killed, airbag-not-deployed person."""
    cars = units.filter(is_known("VEH_MAKE_ID")).select("CRASH_ID", "VEH_MAKE_ID")
    dead = person.filter((F.col("PRSN_INJRY_SEV_ID") == "KILLED")
                         & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")).select("CRASH_ID")
    counts = join_count([cars, dead], ["CRASH_ID"], by=["VEH_MAKE_ID"], name="vehicle_count")
    top = top_by(counts, "vehicle_count", ["VEH_MAKE_ID"], k)
    return Analysis(top, top)


def licensed_hit_and_run(units: DataFrame, person: DataFrame) -> Analysis:
    """Vehicle-person pairs of one crash: a hit-and-run vehicle and a licensed person.

    The stored frame holds the pairs (CRASH_ID, VEH_HNR_FL, DRVR_LIC_TYPE_ID);
    the answer counts them from per-crash counts, without the pairs.
    """
    hnr = units.filter(F.col("VEH_HNR_FL") == "Y").select("CRASH_ID", "VEH_HNR_FL")
    lic = person.filter(licensed()).select("CRASH_ID", "DRVR_LIC_TYPE_ID")
    pairs = hnr.join(lic, "CRASH_ID", "inner").select("CRASH_ID", "VEH_HNR_FL", "DRVR_LIC_TYPE_ID")
    answer = join_count([hnr, lic], ["CRASH_ID"], name="row_count")
    return Analysis(answer, pairs, detail=True)


def states_without_females(person: DataFrame) -> Analysis:
    """Non-female person rows per driver licence state, all states, most first."""
    rows = person.filter(F.col("PRSN_GNDR_ID").isNotNull() & (F.col("PRSN_GNDR_ID") != "FEMALE"))
    out = sort_groups(count_groups(rows, "DRVR_LIC_STATE_ID", "driver_count"),
                      "driver_count", ["DRVR_LIC_STATE_ID"])
    return Analysis(out, out, [F.col("driver_count").desc(), F.col("DRVR_LIC_STATE_ID").asc_nulls_last()])


def casualty_make_ranks(units: DataFrame, first: int = 3, last: int = 5) -> Analysis:
    """Makes ranked ``first`` to ``last`` by summed injuries plus deaths (a NULL addend voids the term)."""
    rows = units.filter(is_known("VEH_MAKE_ID"))
    term = F.col("TOT_INJRY_CNT").cast("bigint") + F.col("DEATH_CNT").cast("bigint")
    out = rank_slice(rows, "VEH_MAKE_ID", term, first, last, name="TOT_CASUALTIES_CNT_AGG")
    return Analysis(out, out)


def body_style_ethnicity(units: DataFrame, person: DataFrame) -> Analysis:
    """Per body style, the ethnic group most often paired with it in the same crash."""
    styles = units.filter(not_in_labels("VEH_BODY_STYL_ID", BODY_STYLE_SENTINELS)) \
        .select("CRASH_ID", "VEH_BODY_STYL_ID")
    groups = person.filter(not_in_labels("PRSN_ETHNICITY_ID", ETHNICITY_SENTINELS)) \
        .select("CRASH_ID", "PRSN_ETHNICITY_ID")
    out = _style_winner(styles, groups, ["CRASH_ID"])
    return Analysis(out, out)


def _style_winner(styles: DataFrame, groups: DataFrame, key: list[str]) -> DataFrame:
    """Per body style, the ethnic group with most (style row, person row) pairs on ``key``."""
    pairs = join_count([styles, groups], key, by=["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"], name="n")
    best = pairs.groupBy("VEH_BODY_STYL_ID").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("PRSN_ETHNICITY_ID").alias("e"))).alias("b"))
    return best.select("VEH_BODY_STYL_ID", F.col("b.e").alias("PRSN_ETHNICITY_ID"))


def alcohol_zip_codes(units: DataFrame, person: DataFrame, k: int = 5) -> Analysis:
    """Top driver ZIP codes by vehicle-person pairs of one crash where the vehicle lists alcohol."""
    drunk = units.filter(any_contains(["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"], "ALCOHOL")) \
        .select("CRASH_ID")
    zips = person.filter(F.col("DRVR_ZIP").isNotNull()).select("CRASH_ID", "DRVR_ZIP")
    counts = join_count([drunk, zips], ["CRASH_ID"], by=["DRVR_ZIP"], name="count")
    top = top_by(counts, "count", ["DRVR_ZIP"], k)
    return Analysis(top, top)


def damage_over(level: int, *columns):
    """True when any of the damage columns reads as a bare number above ``level``."""
    return any_of([lenient_int(c) > level for c in columns])


def insured_severe_damage(damages: DataFrame, units: DataFrame, level: int = 4) -> Analysis:
    """Damage and unit rows of one crash: no damaged property, insured, bare damage level above 4."""
    dmg = damages.filter(F.col("DAMAGED_PROPERTY") == "NONE")
    veh = units.filter((F.col("FIN_RESP_TYPE_ID") == INSURED)
                       & damage_over(level, "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"))
    unit_cols = [c for c in units.columns if c != "CRASH_ID"]
    dmg_cols = [c for c in damages.columns if c != "CRASH_ID"]
    dmg = dmg.select("CRASH_ID", *[F.col(c).alias(f"DAMAGES_{c}" if c in unit_cols else c)
                                   for c in dmg_cols])
    rows = dmg.join(veh, "CRASH_ID", "inner")
    rows = rows.select("CRASH_ID", *[f"DAMAGES_{c}" if c in unit_cols else c for c in dmg_cols],
                       *unit_cols)
    return Analysis(rows, rows, detail=True)


def top_plate_states(units: DataFrame, k: int = 25) -> DataFrame:
    """The k plate-state texts with most units rows among those that read as bare numbers."""
    numeric = units.filter(lenient_int("VEH_LIC_STATE_ID").isNotNull())
    return most_frequent_values(numeric, "VEH_LIC_STATE_ID", k)


def top_colours(units: DataFrame, k: int = 10) -> DataFrame:
    """The k colours other than NULL and 'NA' with most units rows."""
    return most_frequent_values(units.filter(is_known("VEH_COLOR_ID")), "VEH_COLOR_ID", k)


def speeding_makes(charges: DataFrame, person: DataFrame, units: DataFrame, k: int = 5,
                   states: int = 25, colours: int = 10) -> Analysis:
    """Top makes by charge-person-vehicle triples of one crash: speed charge, licensed person,
    top colour and top numeric plate state."""
    speed = charges.filter(F.col("CHARGE").contains("SPEED")).select("CRASH_ID")
    lic = person.filter(licensed()).select("CRASH_ID")
    veh = keep_most_frequent(units, "VEH_LIC_STATE_ID", states, values=top_plate_states(units, states))
    veh = keep_most_frequent(veh, "VEH_COLOR_ID", colours, values=top_colours(units, colours))
    counts = join_count([speed, lic, veh.select("CRASH_ID", "VEH_MAKE_ID")], ["CRASH_ID"],
                        by=["VEH_MAKE_ID"], name="vehicle_count")
    top = top_by(counts, "vehicle_count", ["VEH_MAKE_ID"], k)
    return Analysis(top, top)


# ---------------------------------------------------------------- jobs

def _run(spark: SparkSession, name: str, result: Analysis) -> DataFrame:
    """Store the result and answer from what was stored, so that it is computed once."""
    stored = spark.read.parquet(store(spark, name, result.stored))
    if result.answer is not result.stored:
        return _count_answer(stored)
    return stored.orderBy(*result.order) if result.order else stored


def male_fatality_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store male person rows with a death count above 2 and return their count."""
    t = tables(spark, data_dir)
    return _run(spark, "male_fatality_crashes", male_fatality_crashes(t.primary_person))


def two_wheelers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store motorcycle unit rows and return their count."""
    t = tables(spark, data_dir)
    return _run(spark, "two_wheelers", two_wheelers(t.units))


def fatal_no_airbag_makes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the top five makes with killed, airbag-not-deployed people."""
    t = tables(spark, data_dir)
    return _run(spark, "fatal_no_airbag_makes", fatal_no_airbag_makes(t.units, t.primary_person))


def licensed_hit_and_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hit-and-run / licensed-person pairs and return their count."""
    t = tables(spark, data_dir)
    return _run(spark, "licensed_hit_and_run", licensed_hit_and_run(t.units, t.primary_person))


def states_without_females_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return non-female person counts per licence state."""
    t = tables(spark, data_dir)
    return _run(spark, "states_without_females", states_without_females(t.primary_person))


def casualty_make_ranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the makes ranked 3 to 5 by injuries plus deaths."""
    t = tables(spark, data_dir)
    return _run(spark, "casualty_make_ranks", casualty_make_ranks(t.units))


def body_style_ethnicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the top ethnic group per body style."""
    t = tables(spark, data_dir)
    return _run(spark, "body_style_ethnicity", body_style_ethnicity(t.units, t.primary_person))


def alcohol_zip_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the top five driver ZIP codes of alcohol crashes."""
    t = tables(spark, data_dir)
    return _run(spark, "alcohol_zip_codes", alcohol_zip_codes(t.units, t.primary_person))


def insured_severe_damage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return insured, severely damaged units of crashes without property damage."""
    t = tables(spark, data_dir)
    return _run(spark, "insured_severe_damage", insured_severe_damage(t.damages, t.units))


def speeding_makes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the top five makes of speeding charges."""
    t = tables(spark, data_dir)
    return _run(spark, "speeding_makes", speeding_makes(t.charges, t.primary_person, t.units))
