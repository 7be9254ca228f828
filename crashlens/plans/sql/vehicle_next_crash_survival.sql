WITH timed AS (
    SELECT CRASH_ID, CRASH_TS FROM (
        SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1)
    WHERE CRASH_TS IS NOT NULL),
seen AS (
    SELECT vin, CRASH_TS, row_number() OVER (PARTITION BY vin ORDER BY CRASH_TS) AS place
    FROM (SELECT DISTINCT upper(trim(VIN, ' ')) AS vin, CRASH_ID FROM units) JOIN timed USING (CRASH_ID)
    WHERE regexp_full_match(vin, '[A-HJ-NPR-Z0-9]{17}') AND vin <> repeat(vin[1], 17)),
waits AS (
    SELECT a.CRASH_TS AS began, b.CRASH_TS AS crashed, coalesce(b.CRASH_TS, (SELECT max(CRASH_TS) FROM timed)) AS ended
    FROM seen a LEFT JOIN seen b ON b.vin = a.vin AND b.place = 2 WHERE a.place = 1),
days AS (SELECT (epoch_us(ended) - epoch_us(began)) // 86400000000 AS days, crashed FROM waits),
steps AS (
    SELECT d.days, (SELECT count(*) FROM days w WHERE w.days >= d.days) AS at_risk, count(*) AS next_crashes
    FROM days d WHERE crashed IS NOT NULL GROUP BY d.days)
SELECT days, at_risk, next_crashes, product(1 - next_crashes / at_risk) OVER (ORDER BY days) AS survival FROM steps
