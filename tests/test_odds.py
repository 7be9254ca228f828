import numpy as np
import pytest

from crashlens.plans import odds
from tests.oracle import duck

PERSONS = """
SELECT PRSN_REST_ID IS NOT DISTINCT FROM 'NONE', PRSN_HELMET_ID IS NOT DISTINCT FROM 'NOT WORN',
       PRSN_AIRBAG_ID IS NOT DISTINCT FROM 'NOT DEPLOYED', PRSN_ALC_RSLT_ID IS NOT DISTINCT FROM 'POSITIVE',
       coalesce(PRSN_TYPE_ID LIKE '%MOTORCYCLE%', false), PRSN_TYPE_ID IS NOT DISTINCT FROM 'PEDESTRIAN', coalesce(PRSN_AGE >= 65, false),
       PRSN_INJRY_SEV_ID IN ('KILLED', 'INCAPACITATING INJURY')
FROM (SELECT DISTINCT * FROM primary_person)
WHERE PRSN_INJRY_SEV_ID IN ('KILLED', 'INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY', 'NOT INJURED')
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_gradient_and_errors_person_by_person(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = {r.term: r for r in odds.severe_injury_odds_ratios_job(spark, data_dir).collect()}
    data = np.array(duck(data_dir).execute(PERSONS).fetchall(), float)
    x, y = np.c_[np.ones(len(data)), data[:, :-1]], data[:, -1]
    b = np.r_[0.0, [np.log(rows[t].odds_ratio) for t in odds.risk_terms()]]
    for _ in range(50):  # the intercept is not returned: solve for it alone
        p = 1 / (1 + np.exp(-x @ b))
        b[0] -= ((p - y).sum() + b[0]) / ((p * (1 - p)).sum() + 1)
    p = 1 / (1 + np.exp(-x @ b))
    assert x.T @ (p - y) + b == pytest.approx(np.zeros(8), abs=1e-5)
    error = np.sqrt(np.diag(np.linalg.inv((x.T * (p * (1 - p))) @ x + np.eye(8))))
    for i, t in enumerate(odds.risk_terms(), 1):
        assert rows[t].persons == x[:, i].sum()
        assert [rows[t].ci_low, rows[t].ci_high] == pytest.approx(np.exp([b[i] - 1.96 * error[i], b[i] + 1.96 * error[i]]))


def test_nobody_at_risk(spark, sf0001):
    none = odds.severe_injury_odds_ratios(spark.read.parquet(f"{sf0001}/primary_person.parquet").limit(0)).collect()
    assert [(r.persons, r.odds_ratio) for r in none] == [(0, 1.0)] * 7
