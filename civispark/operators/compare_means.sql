-- Mean streets and house numbers per municipality of 20251117 (old) and 20260119 (new).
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
),
parsed AS (
  SELECT path, content,
         CASE WHEN json_valid(content)
              THEN coalesce(json_type(content) = 'OBJECT'
                            AND json_extract_string(content, '$.data_rilascio') IS NOT NULL, false)
              ELSE false END AS valid
  FROM saved_manifests
), manifests AS (
  SELECT path, valid,
         CASE WHEN valid THEN json_extract_string(doc, '$.data_rilascio') END AS data_rilascio,
         CASE WHEN valid THEN CAST(json_extract_string(doc, '$.data_elaborazione') AS TIMESTAMP) END AS data_elaborazione,
         CASE WHEN valid THEN CAST(json_extract_string(doc, '$.chunk_size_usato') AS BIGINT) END AS chunk_size_usato,
         CASE WHEN valid THEN json_extract_string(doc, '$.file_input.indirizzi') END AS indirizzi,
         CASE WHEN valid THEN json_extract_string(doc, '$.file_input.strade') END AS strade,
         CASE WHEN valid THEN CAST(json_extract_string(doc, '$.statistiche.tot_comuni') AS BIGINT) END AS tot_comuni,
         CASE WHEN valid THEN CAST(json_extract_string(doc, '$.statistiche.tot_strade') AS BIGINT) END AS tot_strade,
         CASE WHEN valid THEN CAST(json_extract_string(doc, '$.statistiche.tot_civici') AS BIGINT) END AS tot_civici,
         CASE WHEN valid THEN CAST(json_extract_string(doc, '$.statistiche.tot_civici_con_coord') AS BIGINT) END AS tot_civici_con_coord,
         CASE WHEN valid THEN CAST(json_extract_string(doc, '$.statistiche.comuni_con_civici_georef') AS BIGINT) END AS comuni_con_civici_georef,
         CASE WHEN valid THEN CAST(json_extract_string(doc, '$.statistiche.strade_per_comune.media') AS DOUBLE) END AS strade_media,
         CASE WHEN valid THEN CAST(json_extract_string(doc, '$.statistiche.strade_per_comune.mediana') AS DOUBLE) END AS strade_mediana,
         CASE WHEN valid THEN CAST(json_extract_string(doc, '$.statistiche.strade_per_comune.min') AS BIGINT) END AS strade_min,
         CASE WHEN valid THEN CAST(json_extract_string(doc, '$.statistiche.strade_per_comune.max') AS BIGINT) END AS strade_max,
         CASE WHEN valid THEN CAST(json_extract_string(doc, '$.statistiche.civici_per_comune.media') AS DOUBLE) END AS civici_media,
         CASE WHEN valid THEN CAST(json_extract_string(doc, '$.statistiche.civici_per_comune.mediana') AS DOUBLE) END AS civici_mediana,
         CASE WHEN valid THEN CAST(json_extract_string(doc, '$.statistiche.civici_per_comune.min') AS BIGINT) END AS civici_min,
         CASE WHEN valid THEN CAST(json_extract_string(doc, '$.statistiche.civici_per_comune.max') AS BIGINT) END AS civici_max
  FROM (SELECT path, valid, CASE WHEN valid THEN content ELSE '{}' END AS doc FROM parsed)
), latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY data_rilascio ORDER BY data_elaborazione DESC NULLS LAST, path DESC) AS rn
    FROM manifests WHERE valid) WHERE rn = 1
),
figures AS (
  SELECT release, tot_comuni, tot_strade, tot_civici, tot_civici_con_coord, comuni_con_civici_georef,
         strade_media, civici_media
  FROM summary
  UNION ALL
  SELECT data_rilascio, tot_comuni, tot_strade, tot_civici, tot_civici_con_coord, comuni_con_civici_georef,
         strade_media, civici_media
  FROM latest WHERE data_rilascio NOT IN (SELECT release FROM summary)
), long AS (
  SELECT release, 1 AS ordinal, 'tot_comuni' AS metrica, tot_comuni AS value FROM figures
  UNION ALL SELECT release, 2, 'tot_strade', tot_strade FROM figures
  UNION ALL SELECT release, 3, 'tot_civici', tot_civici FROM figures
  UNION ALL SELECT release, 4, 'tot_civici_con_coord', tot_civici_con_coord FROM figures
  UNION ALL SELECT release, 5, 'comuni_con_civici_georef', comuni_con_civici_georef FROM figures
)
SELECT 'strade_per_comune' AS metrica, o.strade_media AS vecchia, n.strade_media AS nuova
FROM figures o, figures n WHERE o.release = '20251117' AND n.release = '20260119'
UNION ALL
SELECT 'civici_per_comune', o.civici_media, n.civici_media
FROM figures o, figures n WHERE o.release = '20251117' AND n.release = '20260119'
