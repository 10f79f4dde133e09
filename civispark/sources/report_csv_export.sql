-- Lines of each release's report file: header, then rows by municipality code.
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
SELECT release, CAST(1 AS BIGINT) AS line_no, 'CODICE_COMUNE,num_strade,num_civici,num_civici_con_coord,CODICE_ISTAT' AS line
FROM (SELECT DISTINCT release FROM report)
UNION ALL
SELECT release, CAST(row_number() OVER (PARTITION BY release ORDER BY CODICE_COMUNE) + 1 AS BIGINT),
       CASE WHEN CAST(CODICE_COMUNE AS VARCHAR) IS NULL THEN '' WHEN regexp_matches(CAST(CODICE_COMUNE AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(CODICE_COMUNE AS VARCHAR), '"', '""') || '"' ELSE CAST(CODICE_COMUNE AS VARCHAR) END || ',' || CASE WHEN CAST(num_strade AS VARCHAR) IS NULL THEN '' WHEN regexp_matches(CAST(num_strade AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(num_strade AS VARCHAR), '"', '""') || '"' ELSE CAST(num_strade AS VARCHAR) END || ',' || CASE WHEN CAST(num_civici AS VARCHAR) IS NULL THEN '' WHEN regexp_matches(CAST(num_civici AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(num_civici AS VARCHAR), '"', '""') || '"' ELSE CAST(num_civici AS VARCHAR) END || ',' || CASE WHEN CAST(num_civici_con_coord AS VARCHAR) IS NULL THEN '' WHEN regexp_matches(CAST(num_civici_con_coord AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(num_civici_con_coord AS VARCHAR), '"', '""') || '"' ELSE CAST(num_civici_con_coord AS VARCHAR) END || ',' || CASE WHEN CAST(CODICE_ISTAT AS VARCHAR) IS NULL THEN '' WHEN regexp_matches(CAST(CODICE_ISTAT AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(CODICE_ISTAT AS VARCHAR), '"', '""') || '"' ELSE CAST(CODICE_ISTAT AS VARCHAR) END
FROM report
