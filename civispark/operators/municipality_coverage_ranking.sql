-- Municipalities with house numbers ranked by their located share; ties share a rank.
WITH report AS (
  SELECT coalesce(s.release, a.release) AS release,
         coalesce(s.CODICE_COMUNE, a.CODICE_COMUNE) AS CODICE_COMUNE,
         CAST(coalesce(s.num_strade, 0) AS BIGINT) AS num_strade,
         CAST(coalesce(a.num_civici, 0) AS BIGINT) AS num_civici,
         CAST(coalesce(a.num_civici_con_coord, 0) AS BIGINT) AS num_civici_con_coord,
         coalesce(s.first_istat, '') AS CODICE_ISTAT
  FROM (SELECT release, CODICE_COMUNE, count(*) AS num_strade,
               arg_min_null(CODICE_ISTAT, source_line) AS first_istat
        FROM street_rows WHERE CODICE_COMUNE IS NOT NULL
        GROUP BY release, CODICE_COMUNE) s
  FULL OUTER JOIN
       (SELECT release, CODICE_COMUNE, count(*) AS num_civici,
               count(*) FILTER (WHERE COORD_X_COMUNE IS NOT NULL AND COORD_Y_COMUNE IS NOT NULL
                                AND COORD_X_COMUNE <> '' AND COORD_Y_COMUNE <> '') AS num_civici_con_coord
        FROM address_rows WHERE CODICE_COMUNE IS NOT NULL
        GROUP BY release, CODICE_COMUNE) a
  ON s.release = a.release AND s.CODICE_COMUNE = a.CODICE_COMUNE
)
SELECT release, CODICE_COMUNE, num_civici, num_civici_con_coord, share,
       CAST(rank() OVER (PARTITION BY release ORDER BY share DESC) AS INTEGER) AS rank
FROM (SELECT *, CAST(num_civici_con_coord AS DOUBLE) / num_civici AS share FROM report WHERE num_civici > 0)
