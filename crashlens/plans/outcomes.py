"""Outcome reports over vehicles, people, charges and licence details.

Each report is a few hash aggregates.  Where a report combines several
tables per crash or per unit, their rows or aggregates are unioned and
aggregated once more instead of being joined; a crash summary costs a single
shuffle of the few columns it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.labels import (
    INJURY_LABELS, age_band, any_contains, any_of, clean_label, clean_vin, is_known, valid_vin,
)
from crashlens.operators.graph import connected_components
from crashlens.operators.ranking import top_per_group
from crashlens.plans.common import store, tables
from crashlens.plans.crashes import current_crashes

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]

# Input rows of a crash summary that one task takes, on average.
ROWS_PER_TASK = 250_000

# Injury labels that count as hurt or killed.
HURT_OR_KILLED = ["KILLED", "INCAPACITATING INJURY", "NON-INCAPACITATING INJURY", "POSSIBLE INJURY"]

# Person types that are drivers, and alcohol test results that mean tested.
DRIVER_TYPES = ["DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE"]
TEST_RESULTS = ["POSITIVE", "NEGATIVE"]

# Offence categories of charge texts: (category, any of these substrings), first match wins.
CHARGE_CATEGORIES = [
    ("SPEED", ["SPEED"]),
    ("IMPAIRED", ["INTOXICATED", "ALCOHOL", "OPEN CONTAINER"]),
    ("LICENSE", ["LICENSE"]),
    ("INSURANCE", ["FINANCIAL RESPONSIBILITY", "INSURANCE"]),
]

# Injury severity labels and the pivot column each is counted in; others go to "other".
SEVERITY_COLUMNS = [
    ("not_injured", "NOT INJURED"), ("possible", "POSSIBLE INJURY"),
    ("non_incapacitating", "NON-INCAPACITATING INJURY"), ("incapacitating", "INCAPACITATING INJURY"),
    ("killed", "KILLED"),
]


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def crash_summary(units: DataFrame, person: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per crash in units or primary_person: units, persons, killed, injured,
    distinct charges and whether a vehicle left the scene.

    All rows of a crash are brought together once, in as many parts as the number of rows needs:
    what a task keeps in memory does not grow with the tables.
    """
    none, no = F.lit(None), F.lit(0)
    charge = F.struct(*[F.col(c) for c in charges.columns])
    rows = units.select(*UNIT_KEY, none.cast("int").alias("PRSN_NBR"), F.lit("unit").alias("kind"), none.cast(charges.schema).alias("charge"),
                        _flag(F.col("VEH_HNR_FL") == "Y").alias("hnr"), no.alias("killed"), no.alias("injured")) \
        .union(person.select(*PERSON_KEY, F.lit("person"), none.cast(charges.schema), no, _flag(F.col("PRSN_INJRY_SEV_ID") == "KILLED"),
                             _flag(F.col("PRSN_INJRY_SEV_ID").isin(INJURY_LABELS)))) \
        .union(charges.select("CRASH_ID", none.cast("int"), none.cast("int"), F.lit("charge"), charge, no, no, no))
    parts = 1 + sum(df.count() for df in (units, person, charges)) // ROWS_PER_TASK
    different = rows.repartition(parts, "CRASH_ID").groupBy(*PERSON_KEY, "kind", "charge").agg(
        *[F.max(c).alias(c) for c in ("hnr", "killed", "injured")])
    kind = F.col("kind")
    return different.groupBy("CRASH_ID").agg(
        _count_if(kind == "unit").alias("units_count"), _count_if(kind == "person").alias("persons_count"),
        F.sum("killed").alias("killed"), F.sum("injured").alias("injured"), _count_if(kind == "charge").alias("charges_count"),
        (F.max("hnr") == 1).alias("hit_and_run")).filter("units_count + persons_count > 0")


def age_band_injury_rates(person: DataFrame) -> DataFrame:
    """Killed and hurt-or-killed rates per ten-year age band (distinct rows)."""
    rows = person.distinct()
    sev = F.col("PRSN_INJRY_SEV_ID")
    out = rows.groupBy(age_band("PRSN_AGE").alias("age_band")).agg(
        F.count(F.lit(1)).alias("persons"), _count_if(sev == "KILLED").alias("killed"),
        _count_if(sev.isin(HURT_OR_KILLED)).alias("hurt_or_killed"))
    return out.withColumn("killed_rate", F.col("killed") / F.col("persons"))


def motorcycle_helmet_fatality(units: DataFrame, person: DataFrame) -> DataFrame:
    """Death rates of people on two-wheelers by helmet use."""
    style = F.col("VEH_BODY_STYL_ID")
    bikes = units.filter(F.upper(style).contains("MOTORCYCLE") | (style == "MOPED")).select(*UNIT_KEY)
    riders = person.distinct().join(bikes, UNIT_KEY, "left_semi")
    out = riders.groupBy("PRSN_HELMET_ID").agg(
        F.count(F.lit(1)).alias("persons"), _count_if(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed"))
    return out.withColumn("killed_rate", F.col("killed") / F.col("persons"))


def charge_category(charge: Column) -> Column:
    """The offence category of an officer-typed charge text."""
    text = clean_label(charge)
    expr = F.when(charge.isNull(), F.lit("MISSING"))
    for category, words in CHARGE_CATEGORIES:
        expr = expr.when(any_of([text.contains(w) for w in words]), F.lit(category))
    return expr.otherwise(F.lit("OTHER"))


def charge_category_counts(charges: DataFrame) -> DataFrame:
    """Charges, charged people and crashes per offence category (distinct rows)."""
    rows = charges.distinct().withColumn("category", charge_category(F.col("CHARGE")))
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("charges"),
        F.countDistinct(*PERSON_KEY).alias("persons"),
        F.countDistinct("CRASH_ID").alias("crashes"))


def repeat_vehicle_crashes(units: DataFrame, min_crashes: int = 2) -> DataFrame:
    """Valid VINs seen in at least ``min_crashes`` distinct crashes."""
    vins = units.select(clean_vin("VIN").alias("VIN"), "CRASH_ID").filter(valid_vin("VIN")).distinct()
    out = vins.groupBy("VIN").agg(F.count(F.lit(1)).alias("crash_count"),
                                  F.min("CRASH_ID").alias("first_crash_id"),
                                  F.max("CRASH_ID").alias("last_crash_id"))
    return out.filter(F.col("crash_count") >= min_crashes)


def endorsement_charge_rates(endorsements: DataFrame, person: DataFrame, charges: DataFrame) -> DataFrame:
    """Commercial drivers and charged commercial drivers per licence endorsement."""
    drivers = person.filter(F.col("DRVR_LIC_TYPE_ID") == "COMMERCIAL DRIVER LIC.").select(*PERSON_KEY).distinct()
    charged = charges.select(*PERSON_KEY).distinct().withColumn("charged", F.lit(1))
    labels = endorsements.select(*UNIT_KEY, "DRVR_LIC_ENDORS_ID").distinct()
    rows = drivers.join(charged, PERSON_KEY, "left").join(labels, UNIT_KEY, "inner")
    return rows.groupBy("DRVR_LIC_ENDORS_ID").agg(
        F.count(F.lit(1)).alias("drivers"),
        F.coalesce(F.sum("charged"), F.lit(0)).cast("bigint").alias("charged_drivers"))


def restriction_alcohol_rates(restrictions: DataFrame, units: DataFrame) -> DataFrame:
    """Per licence restriction, the share of its vehicles with an alcohol contributing factor."""
    alcohol = any_contains(["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"], "ALCOHOL", ignore_case=True)
    per_unit = units.groupBy(*UNIT_KEY).agg(F.max(_flag(alcohol)).alias("alcohol"))
    labels = restrictions.select(*UNIT_KEY, "DRVR_LIC_RESTRIC_ID").distinct()
    rows = labels.join(per_unit, UNIT_KEY, "inner")
    out = rows.groupBy("DRVR_LIC_RESTRIC_ID").agg(
        F.count(F.lit(1)).alias("units"), F.sum("alcohol").cast("bigint").alias("alcohol_units"))
    return out.withColumn("alcohol_rate", F.col("alcohol_units") / F.col("units"))


def make_model_year_casualties(units: DataFrame) -> DataFrame:
    """Vehicles, casualties and deaths per make and model year (distinct rows)."""
    inj = F.coalesce(F.col("TOT_INJRY_CNT").cast("bigint"), F.lit(0))
    dead = F.coalesce(F.col("DEATH_CNT").cast("bigint"), F.lit(0))
    return units.distinct().groupBy("VEH_MAKE_ID", "VEH_MOD_YEAR").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum(inj + dead).alias("casualties"),
        F.sum(dead).alias("deaths"))


def airbag_outcomes(person: DataFrame) -> DataFrame:
    """Killed and incapacitated people per airbag deployment value (distinct rows)."""
    sev = F.col("PRSN_INJRY_SEV_ID")
    out = person.distinct().groupBy("PRSN_AIRBAG_ID").agg(
        F.count(F.lit(1)).alias("persons"), _count_if(sev == "KILLED").alias("killed"),
        _count_if(sev == "INCAPACITATING INJURY").alias("incapacitated"))
    return out.withColumn("killed_rate", F.col("killed") / F.col("persons"))


def alcohol_positive_by_age(person: DataFrame) -> DataFrame:
    """Share of alcohol-tested drivers who tested positive, and their mean BAC, per age band."""
    tested = person.distinct().filter(F.col("PRSN_TYPE_ID").isin(DRIVER_TYPES)
                                      & F.col("PRSN_ALC_RSLT_ID").isin(TEST_RESULTS))
    positive = F.col("PRSN_ALC_RSLT_ID") == "POSITIVE"
    out = tested.groupBy(age_band("PRSN_AGE").alias("age_band")).agg(
        F.count(F.lit(1)).alias("tested"), _count_if(positive).alias("positive"),
        F.avg(F.when(positive, F.col("PRSN_BAC_TEST_RSLT"))).alias("mean_bac"))
    return out.select("age_band", "tested", "positive",
                      (F.col("positive") / F.col("tested")).alias("positive_rate"), "mean_bac")


def make_state_rollup(units: DataFrame) -> DataFrame:
    """Vehicles per (make, plate state), per make and overall, with the rollup level."""
    out = units.distinct().rollup("VEH_MAKE_ID", "VEH_LIC_STATE_ID").agg(
        F.count(F.lit(1)).alias("vehicles"), F.grouping_id().alias("__gid"))
    level = F.when(F.col("__gid") == 0, 2).when(F.col("__gid") == 1, 1).otherwise(0).cast("int")
    return out.select("VEH_MAKE_ID", "VEH_LIC_STATE_ID", level.alias("level"), "vehicles")


def severity_by_body_pivot(units: DataFrame, person: DataFrame) -> DataFrame:
    """People per body style of their vehicle, in one column per injury severity."""
    styles = units.select(*UNIT_KEY, "VEH_BODY_STYL_ID").distinct()
    rows = person.distinct().select(*UNIT_KEY, "PRSN_INJRY_SEV_ID").join(styles, UNIT_KEY, "inner")
    sev = F.col("PRSN_INJRY_SEV_ID")
    named = [label for _, label in SEVERITY_COLUMNS]
    aggs = [_count_if(sev == label).alias(name) for name, label in SEVERITY_COLUMNS]
    aggs.append(_count_if(sev.isNull() | ~sev.isin(named)).alias("other"))
    return rows.groupBy("VEH_BODY_STYL_ID").agg(*aggs)


def units_per_crash_histogram(units: DataFrame) -> DataFrame:
    """Crashes by their number of distinct units."""
    per_crash = units.select(*UNIT_KEY).distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("vehicles"))
    return per_crash.groupBy("vehicles").agg(F.count(F.lit(1)).alias("crashes"))


# ---------------------------------------------------------------- jobs

def crash_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the per-crash summary table."""
    t = tables(spark, data_dir)
    path = store(spark, "crash_summary", crash_summary(t.units, t.primary_person, t.charges))
    return spark.read.parquet(path)


def age_band_injury_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injury and death rates by age band."""
    return age_band_injury_rates(tables(spark, data_dir).primary_person)


def motorcycle_helmet_fatality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-wheeler death rates by helmet use."""
    t = tables(spark, data_dir)
    return motorcycle_helmet_fatality(t.units, t.primary_person)


def charge_category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges, people and crashes per offence category."""
    return charge_category_counts(tables(spark, data_dir).charges)


def repeat_vehicle_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles seen in more than one crash."""
    return repeat_vehicle_crashes(tables(spark, data_dir).units)


def endorsement_charge_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commercial drivers charged, per endorsement."""
    t = tables(spark, data_dir)
    return endorsement_charge_rates(t.endorsements, t.primary_person, t.charges)


def restriction_alcohol_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alcohol share of vehicles per licence restriction."""
    t = tables(spark, data_dir)
    return restriction_alcohol_rates(t.restrictions, t.units)


def make_model_year_casualties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles, casualties and deaths per make and model year."""
    return make_model_year_casualties(tables(spark, data_dir).units)


def airbag_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes by airbag deployment."""
    return airbag_outcomes(tables(spark, data_dir).primary_person)


def alcohol_positive_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive alcohol tests of drivers by age band."""
    return alcohol_positive_by_age(tables(spark, data_dir).primary_person)


def make_state_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle counts rolled up by make and plate state."""
    return make_state_rollup(tables(spark, data_dir).units)


def severity_by_body_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per body style, pivoted by injury severity."""
    t = tables(spark, data_dir)
    return severity_by_body_pivot(t.units, t.primary_person)


def units_per_crash_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes by number of units."""
    return units_per_crash_histogram(tables(spark, data_dir).units)


def vin_crash_components(units: DataFrame) -> DataFrame:
    """Crashes linked, transitively, by sharing a valid VIN; components of two or more crashes."""
    edges = units.select("CRASH_ID", clean_vin("VIN").alias("VIN")).filter(valid_vin("VIN"))
    comps = connected_components(edges, "CRASH_ID", "VIN")
    return comps.filter(F.col("component_size") >= 2)


def vin_crash_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of crashes linked by shared vehicles."""
    return vin_crash_components(tables(spark, data_dir).units)


# Factor labels that name no contributing factor.
FACTOR_SENTINELS = ["NA", "NONE", "UNKNOWN"]


def contributing_factor_ranking(units: DataFrame, current: DataFrame) -> DataFrame:
    """Per contributing factor (either factor column, exact text): vehicles and crashes citing it,
    and how many of those crashes are currently reported fatal."""
    pairs = F.explode(F.array("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"))
    cited = units.select(*UNIT_KEY, pairs.alias("factor")) \
        .filter(F.col("factor").isNotNull() & ~F.col("factor").isin(FACTOR_SENTINELS)).distinct()
    fatal = current.filter(F.col("CRASH_SEV_ID") == "FATAL").select("CRASH_ID").withColumn("fatal", F.lit(1))
    rows = cited.join(fatal, "CRASH_ID", "left")
    out = rows.groupBy("factor").agg(
        F.count(F.lit(1)).alias("vehicles"), F.countDistinct("CRASH_ID").alias("crashes"),
        F.countDistinct(F.when(F.col("fatal") == 1, F.col("CRASH_ID"))).alias("fatal_crashes"))
    return out.withColumn("fatal_share", F.col("fatal_crashes") / F.col("crashes"))


def out_of_state_drivers(units: DataFrame, person: DataFrame) -> DataFrame:
    """Per plate state: vehicles whose driver holds a licence of another state.

    Vehicles and drivers are matched on the unit key; states are compared
    trimmed and upper-cased, and only known states (not NULL, 'NA', 'UN' or
    blank) take part.
    """
    def known(c):
        v = clean_label(F.col(c))
        return v.isNotNull() & ~v.isin("NA", "UN", "")
    plates = units.filter(known("VEH_LIC_STATE_ID")) \
        .select(*UNIT_KEY, clean_label(F.col("VEH_LIC_STATE_ID")).alias("plate_state")).distinct()
    drivers = person.filter(F.col("PRSN_TYPE_ID").isin("DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE") & known("DRVR_LIC_STATE_ID")) \
        .select(*UNIT_KEY, clean_label(F.col("DRVR_LIC_STATE_ID")).alias("licence_state")).distinct()
    pairs = plates.join(drivers, UNIT_KEY, "inner")
    per_unit = pairs.groupBy(*UNIT_KEY, "plate_state").agg(
        F.max((F.col("licence_state") != F.col("plate_state")).cast("int")).alias("other"))
    out = per_unit.groupBy("plate_state").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum("other").cast("bigint").alias("out_of_state"))
    return out.withColumn("out_of_state_share", F.col("out_of_state") / F.col("vehicles"))


def contributing_factor_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributing factors with the vehicles, crashes and fatal crashes citing them."""
    t = tables(spark, data_dir)
    return contributing_factor_ranking(t.units, current_crashes(t.crashes.drop("NARRATIVE")))


def out_of_state_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of vehicles per plate state driven by a driver licensed elsewhere."""
    t = tables(spark, data_dir)
    return out_of_state_drivers(t.units, t.primary_person)


def top_makes_per_plate_state(units: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` makes with most vehicles in each plate state (exact text; neither may be NULL or 'NA')."""
    rows = units.filter(is_known("VEH_LIC_STATE_ID") & is_known("VEH_MAKE_ID")) \
        .select(*UNIT_KEY, "VEH_LIC_STATE_ID", "VEH_MAKE_ID").distinct()
    out = top_per_group(rows, "VEH_LIC_STATE_ID", "VEH_MAKE_ID", n, count_name="vehicles", rank_name="rank")
    return out.select("VEH_LIC_STATE_ID", "VEH_MAKE_ID", "vehicles", F.col("rank").cast("int"))


def top_makes_per_plate_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most common makes of each plate state."""
    return top_makes_per_plate_state(tables(spark, data_dir).units)


def pedestrian_casualties_by_county(current: DataFrame, person: DataFrame) -> DataFrame:
    """Per county of the current crash: crashes with a pedestrian, pedestrians, and pedestrians killed.

    Pedestrians are person keys whose PRSN_TYPE_ID is 'PEDESTRIAN'; a person
    counts as killed when any of its rows says 'KILLED'.
    """
    peds = person.filter(F.col("PRSN_TYPE_ID") == "PEDESTRIAN").groupBy(*PERSON_KEY).agg(
        F.max(_flag(F.col("PRSN_INJRY_SEV_ID") == "KILLED")).alias("killed"))
    rows = peds.join(current.select("CRASH_ID", "CNTY_NAME"), "CRASH_ID", "inner")
    return rows.groupBy("CNTY_NAME").agg(
        F.countDistinct("CRASH_ID").alias("crashes"), F.count(F.lit(1)).alias("pedestrians"),
        F.sum("killed").cast("bigint").alias("pedestrians_killed"))


def pedestrian_casualties_by_county_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes with pedestrians, pedestrians and pedestrian deaths per county."""
    t = tables(spark, data_dir)
    return pedestrian_casualties_by_county(current_crashes(t.crashes.drop("NARRATIVE")), t.primary_person)
