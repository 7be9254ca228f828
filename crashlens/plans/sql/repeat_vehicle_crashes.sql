WITH v AS (
  SELECT DISTINCT upper(trim(VIN)) AS VIN, CRASH_ID FROM units
  WHERE regexp_full_match(upper(trim(VIN)), '[A-HJ-NPR-Z0-9]{17}')
    AND length(replace(upper(trim(VIN)), left(upper(trim(VIN)), 1), '')) > 0)
SELECT VIN, CAST(count(*) AS BIGINT) AS crash_count, min(CRASH_ID) AS first_crash_id, max(CRASH_ID) AS last_crash_id
FROM v GROUP BY VIN HAVING count(*) >= 2
