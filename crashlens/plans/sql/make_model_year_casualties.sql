SELECT VEH_MAKE_ID, VEH_MOD_YEAR, CAST(count(*) AS BIGINT) AS vehicles,
       CAST(sum(coalesce(TOT_INJRY_CNT, 0) + coalesce(DEATH_CNT, 0)) AS BIGINT) AS casualties,
       CAST(sum(coalesce(DEATH_CNT, 0)) AS BIGINT) AS deaths
FROM (SELECT DISTINCT * FROM units) GROUP BY 1, 2
