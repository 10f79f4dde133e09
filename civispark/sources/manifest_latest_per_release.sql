-- One manifest per release: latest processing time, ties to the greatest path.
WITH parsed AS (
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
)
SELECT data_rilascio, path, data_elaborazione, tot_comuni, tot_strade, tot_civici, tot_civici_con_coord,
       comuni_con_civici_georef FROM latest
