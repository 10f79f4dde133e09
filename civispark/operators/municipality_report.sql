-- Per release and non-null municipality code: street rows, house-number rows,
-- house numbers with both coordinates non-null and non-empty, and the code on
-- the first street line (smallest source_line), '' when missing.
WITH s AS (
  SELECT release, CODICE_COMUNE, count(*) AS num_strade,
         arg_min_null(CODICE_ISTAT, source_line) AS first_istat
  FROM street_rows WHERE CODICE_COMUNE IS NOT NULL
  GROUP BY release, CODICE_COMUNE
), a AS (
  SELECT release, CODICE_COMUNE, count(*) AS num_civici,
         count(*) FILTER (WHERE COORD_X_COMUNE IS NOT NULL AND COORD_Y_COMUNE IS NOT NULL
                          AND COORD_X_COMUNE <> '' AND COORD_Y_COMUNE <> '') AS num_civici_con_coord
  FROM address_rows WHERE CODICE_COMUNE IS NOT NULL
  GROUP BY release, CODICE_COMUNE
)
SELECT coalesce(s.release, a.release) AS release,
       coalesce(s.CODICE_COMUNE, a.CODICE_COMUNE) AS CODICE_COMUNE,
       CAST(coalesce(s.num_strade, 0) AS BIGINT) AS num_strade,
       CAST(coalesce(a.num_civici, 0) AS BIGINT) AS num_civici,
       CAST(coalesce(a.num_civici_con_coord, 0) AS BIGINT) AS num_civici_con_coord,
       coalesce(s.first_istat, '') AS CODICE_ISTAT
FROM s FULL OUTER JOIN a ON s.release = a.release AND s.CODICE_COMUNE = a.CODICE_COMUNE
