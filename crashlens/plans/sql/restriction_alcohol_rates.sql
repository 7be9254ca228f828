WITH per_unit AS (
  SELECT CRASH_ID, UNIT_NBR,
         bool_or(coalesce(contains(upper(CONTRIB_FACTR_1_ID), 'ALCOHOL'), false)
                 OR coalesce(contains(upper(CONTRIB_FACTR_2_ID), 'ALCOHOL'), false)) AS alcohol
  FROM units GROUP BY 1, 2),
labels AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_RESTRIC_ID FROM restrictions)
SELECT l.DRVR_LIC_RESTRIC_ID, CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE alcohol) AS BIGINT) AS alcohol_units,
       count(*) FILTER (WHERE alcohol) / count(*) AS alcohol_rate
FROM labels l JOIN per_unit u ON l.CRASH_ID = u.CRASH_ID AND l.UNIT_NBR = u.UNIT_NBR
GROUP BY 1
