-- Located house numbers and covered municipalities as counts and percentages.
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
),
labels AS (
  SELECT release FROM street_rows UNION SELECT release FROM address_rows
),
summary AS (
  SELECT l.release,
         CAST(coalesce(f.tot_comuni, 0) AS BIGINT) AS tot_comuni,
         CAST(coalesce(f.tot_strade, 0) AS BIGINT) AS tot_strade,
         CAST(coalesce(f.tot_civici, 0) AS BIGINT) AS tot_civici,
         CAST(coalesce(f.tot_civici_con_coord, 0) AS BIGINT) AS tot_civici_con_coord,
         CAST(coalesce(f.comuni_con_civici_georef, 0) AS BIGINT) AS comuni_con_civici_georef,
         CAST(coalesce(f.strade_media, 0.0) AS DOUBLE) AS strade_media,
         CAST(coalesce(f.strade_mediana, 0.0) AS DOUBLE) AS strade_mediana,
         CAST(coalesce(f.strade_min, 0) AS BIGINT) AS strade_min,
         CAST(coalesce(f.strade_max, 0) AS BIGINT) AS strade_max,
         CAST(coalesce(f.civici_media, 0.0) AS DOUBLE) AS civici_media,
         CAST(coalesce(f.civici_mediana, 0.0) AS DOUBLE) AS civici_mediana,
         CAST(coalesce(f.civici_min, 0) AS BIGINT) AS civici_min,
         CAST(coalesce(f.civici_max, 0) AS BIGINT) AS civici_max
  FROM labels l LEFT JOIN (
    SELECT release,
           count(*) AS tot_comuni,
           sum(num_strade) AS tot_strade,
           sum(num_civici) AS tot_civici,
           sum(num_civici_con_coord) AS tot_civici_con_coord,
           count(*) FILTER (WHERE num_civici_con_coord > 0) AS comuni_con_civici_georef,
           avg(num_strade) FILTER (WHERE num_strade > 0) AS strade_media,
           median(num_strade) FILTER (WHERE num_strade > 0) AS strade_mediana,
           min(num_strade) FILTER (WHERE num_strade > 0) AS strade_min,
           max(num_strade) FILTER (WHERE num_strade > 0) AS strade_max,
           avg(num_civici) FILTER (WHERE num_civici > 0) AS civici_media,
           median(num_civici) FILTER (WHERE num_civici > 0) AS civici_mediana,
           min(num_civici) FILTER (WHERE num_civici > 0) AS civici_min,
           max(num_civici) FILTER (WHERE num_civici > 0) AS civici_max
    FROM report GROUP BY release) f ON f.release = l.release
)
SELECT release, tot_comuni, comuni_con_civici_georef,
       CASE WHEN tot_comuni = 0 THEN NULL ELSE 100.0 * comuni_con_civici_georef / tot_comuni END AS perc_comuni_georef,
       tot_civici, tot_civici_con_coord,
       CASE WHEN tot_civici = 0 THEN NULL ELSE 100.0 * tot_civici_con_coord / tot_civici END AS perc_civici_con_coord
FROM summary
