-- Municipalities, house numbers and located share per release and current province.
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
SELECT release, provincia, CAST(count(*) AS BIGINT) AS comuni, CAST(sum(num_civici) AS BIGINT) AS num_civici,
       CAST(sum(num_civici_con_coord) AS BIGINT) AS num_civici_con_coord,
       CASE WHEN sum(num_civici) = 0 THEN NULL ELSE 100.0 * sum(num_civici_con_coord) / sum(num_civici) END AS perc_civici_con_coord
FROM report r LEFT JOIN (SELECT CODISTAT, min(SIGLAPROVINCIA) AS provincia FROM registry_entries
                         WHERE DATACESSAZIONE IS NULL GROUP BY CODISTAT) p ON r.CODICE_ISTAT = p.CODISTAT
GROUP BY release, provincia
