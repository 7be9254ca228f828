SELECT CAST(count(DISTINCT u.CRASH_ID) AS BIGINT) AS crash_count
FROM units u
WHERE u.FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
  AND (TRY_CAST(NULLIF(regexp_extract(u.VEH_DMAG_SCL_1_ID, '([0-9]+)', 1), '') AS INTEGER) > 4
    OR TRY_CAST(NULLIF(regexp_extract(u.VEH_DMAG_SCL_2_ID, '([0-9]+)', 1), '') AS INTEGER) > 4)
  AND NOT EXISTS (
    SELECT 1 FROM damages d
    WHERE d.CRASH_ID = u.CRASH_ID AND d.DAMAGED_PROPERTY IS NOT NULL AND d.DAMAGED_PROPERTY <> 'NONE')
