-- Coordinate text per release, axis and class.
SELECT release, axis, class, CAST(count(*) AS BIGINT) AS "values" FROM (
  SELECT release, 'x' AS axis, CASE WHEN COORD_X_COMUNE IS NULL THEN 'null' WHEN COORD_X_COMUNE = '' THEN 'empty' WHEN regexp_full_match(COORD_X_COMUNE, '[\t\p{Zs}]+') THEN 'blank' WHEN regexp_full_match(COORD_X_COMUNE, '-?[0-9]+,[0-9]+') THEN 'decimal_comma' WHEN regexp_full_match(COORD_X_COMUNE, '-?[0-9]+\.[0-9]+') THEN 'decimal_point' WHEN regexp_full_match(COORD_X_COMUNE, '-?[0-9]+') THEN 'integer' ELSE 'other' END AS class FROM address_rows
  UNION ALL
  SELECT release, 'y', CASE WHEN COORD_Y_COMUNE IS NULL THEN 'null' WHEN COORD_Y_COMUNE = '' THEN 'empty' WHEN regexp_full_match(COORD_Y_COMUNE, '[\t\p{Zs}]+') THEN 'blank' WHEN regexp_full_match(COORD_Y_COMUNE, '-?[0-9]+,[0-9]+') THEN 'decimal_comma' WHEN regexp_full_match(COORD_Y_COMUNE, '-?[0-9]+\.[0-9]+') THEN 'decimal_point' WHEN regexp_full_match(COORD_Y_COMUNE, '-?[0-9]+') THEN 'integer' ELSE 'other' END FROM address_rows)
GROUP BY release, axis, class
