"""Odds of a severe injury by risk factor, each adjusted for the others.

All risk factors are yes or no, so people with the same factors and outcome are alike to the model.
Spark counts each combination once, whatever the number of people; the logistic model is then fitted
to at most 256 counts by Newton's method, and the inverse of its Hessian gives the errors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.common import tables

SEVERE = ["KILLED", "INCAPACITATING INJURY"]
MILDER = ["NON-INCAPACITATING INJURY", "POSSIBLE INJURY", "NOT INJURED"]


def risk_terms() -> dict[str, Column]:
    """The risk factors by name; a missing value is not at risk."""
    terms = {
        "no_restraint": F.col("PRSN_REST_ID") == "NONE",
        "no_helmet": F.col("PRSN_HELMET_ID") == "NOT WORN",
        "airbag_not_deployed": F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED",
        "alcohol_positive": F.col("PRSN_ALC_RSLT_ID") == "POSITIVE",
        "motorcycle": F.col("PRSN_TYPE_ID").contains("MOTORCYCLE"),
        "pedestrian": F.col("PRSN_TYPE_ID") == "PEDESTRIAN",
        "aged_65_up": F.col("PRSN_AGE") >= 65,
    }
    return {name: F.coalesce(term, F.lit(False)).cast("double").alias(name) for name, term in terms.items()}


def penalised_logit(x: np.ndarray, outcome: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and standard errors of a logistic model of ``n`` equal cases per row of ``x``.

    Minimises the negative log-likelihood plus half the sum of squared coefficients.  The penalty
    makes the function strictly convex, so there is one minimum, also for factors that nobody has.
    """
    def loss(b: np.ndarray) -> float:
        return float(n @ np.logaddexp(0, x @ b) - (n * outcome) @ (x @ b) + b @ b / 2)

    b = np.zeros(x.shape[1])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-(x @ b)))
        hessian = (x * (n * chance * (1 - chance))[:, None]).T @ x + np.eye(len(b))
        gradient = x.T @ (n * (chance - outcome)) + b
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-18 * max(1.0, n.sum()):
            break
        size = 1.0
        while size > 1e-8 and loss(b - size * step) > loss(b):
            size /= 2
        b = b - size * step
    return b, np.sqrt(np.diag(np.linalg.inv(hessian)))


def severe_injury_odds_ratios(person: DataFrame) -> DataFrame:
    """Odds ratio of death or incapacitating injury per risk factor, with its 95 % interval and the people at risk."""
    terms = risk_terms()
    people = person.distinct().filter(F.col("PRSN_INJRY_SEV_ID").isin(SEVERE + MILDER))
    severe = F.col("PRSN_INJRY_SEV_ID").isin(SEVERE).cast("double").alias("severe")
    alike = people.select(*terms.values(), severe).groupBy(*terms, "severe").agg(F.count(F.lit(1)).alias("n")).orderBy(*terms, "severe").toPandas()
    x, n = alike[list(terms)].to_numpy(float), alike["n"].to_numpy(float)
    b, error = penalised_logit(np.c_[np.ones(len(x)), x], alike["severe"].to_numpy(float), n)
    rows = [(name, int(n @ x[:, i]), *(float(np.exp(v)) for v in (b[i + 1], b[i + 1] - 1.96 * error[i + 1], b[i + 1] + 1.96 * error[i + 1])))
            for i, name in enumerate(terms)]
    return person.sparkSession.createDataFrame(rows, "term string, persons bigint, odds_ratio double, ci_low double, ci_high double")


def severe_injury_odds_ratios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios of a severe injury per risk factor."""
    return severe_injury_odds_ratios(tables(spark, data_dir).primary_person)
