SELECT CAST(floor(PRSN_AGE / 10) * 10 AS INTEGER) AS age_band, CAST(count(*) AS BIGINT) AS persons,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS killed,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID IN ('KILLED', 'INCAPACITATING INJURY',
            'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY')) AS BIGINT) AS hurt_or_killed,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') / count(*) AS killed_rate
FROM (SELECT DISTINCT * FROM primary_person) GROUP BY 1
