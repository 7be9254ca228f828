WITH latest AS (
    SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1),
records AS (
    SELECT (CRASH_ID, UNIT_NBR, PRSN_NBR) AS person, CNTY_NAME, CAST(year(timezone('UTC', CRASH_TS)) AS INT) AS crash_year,
           CAST(floor(PRSN_AGE / 10) * 10 AS INT) AS age_band, PRSN_GNDR_ID, PRSN_INJRY_SEV_ID
    FROM (SELECT DISTINCT * FROM primary_person) JOIN latest USING (CRASH_ID)),
sizes AS (
    SELECT CNTY_NAME, crash_year, age_band, PRSN_GNDR_ID, count(DISTINCT person) AS people FROM records GROUP BY ALL),
coarser AS (
    SELECT r.* REPLACE (CASE WHEN people >= 10 THEN r.CNTY_NAME END AS CNTY_NAME)
    FROM records r JOIN sizes s ON r.CNTY_NAME IS NOT DISTINCT FROM s.CNTY_NAME AND r.crash_year IS NOT DISTINCT FROM s.crash_year
        AND r.age_band IS NOT DISTINCT FROM s.age_band AND r.PRSN_GNDR_ID IS NOT DISTINCT FROM s.PRSN_GNDR_ID),
groups AS (
    SELECT CNTY_NAME, crash_year, age_band, PRSN_GNDR_ID, count(DISTINCT person) AS people FROM coarser GROUP BY ALL)
SELECT c.CNTY_NAME, c.crash_year, c.age_band, c.PRSN_GNDR_ID, c.PRSN_INJRY_SEV_ID
FROM coarser c JOIN groups g ON c.CNTY_NAME IS NOT DISTINCT FROM g.CNTY_NAME AND c.crash_year IS NOT DISTINCT FROM g.crash_year
    AND c.age_band IS NOT DISTINCT FROM g.age_band AND c.PRSN_GNDR_ID IS NOT DISTINCT FROM g.PRSN_GNDR_ID
WHERE people >= 10
