WITH sums AS (
  SELECT VEH_MAKE_ID,
         CAST(sum(coalesce(CAST(TOT_INJRY_CNT AS BIGINT), 0) + coalesce(DEATH_CNT, 0)) AS BIGINT) AS TOT_CASUALTIES_CNT_AGG
  FROM units
  WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID <> 'NA'
  GROUP BY VEH_MAKE_ID
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY TOT_CASUALTIES_CNT_AGG DESC NULLS LAST, VEH_MAKE_ID ASC) AS INTEGER) AS "rank"
  FROM sums
)
SELECT VEH_MAKE_ID, TOT_CASUALTIES_CNT_AGG, "rank" FROM ranked WHERE "rank" BETWEEN 3 AND 5
