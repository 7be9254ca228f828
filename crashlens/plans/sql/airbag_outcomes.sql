SELECT PRSN_AIRBAG_ID, CAST(count(*) AS BIGINT) AS persons,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS killed,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'INCAPACITATING INJURY') AS BIGINT) AS incapacitated,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') / count(*) AS killed_rate
FROM (SELECT DISTINCT * FROM primary_person) GROUP BY 1
