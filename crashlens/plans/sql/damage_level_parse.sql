WITH labels AS (
  SELECT VEH_DMAG_SCL_1_ID AS damage_label FROM units
  UNION ALL SELECT VEH_DMAG_SCL_2_ID FROM units)
SELECT damage_label,
       TRY_CAST(NULLIF(regexp_extract(damage_label, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1), '') AS INTEGER) AS coded_level,
       TRY_CAST(NULLIF(regexp_extract(damage_label, '([0-9]+)', 1), '') AS INTEGER) AS stated_level,
       CAST(count(*) AS BIGINT) AS label_rows
FROM labels GROUP BY damage_label
