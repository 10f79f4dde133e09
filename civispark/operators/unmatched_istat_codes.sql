-- Non-null address codes equal to no registry code, with rows and located rows.
SELECT release, CODICE_ISTAT, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE regexp_matches(COORD_X_COMUNE, '[^\p{Zs}]') AND regexp_matches(COORD_Y_COMUNE, '[^\p{Zs}]')) AS BIGINT) AS located
FROM address_rows a
WHERE CODICE_ISTAT IS NOT NULL AND NOT EXISTS (SELECT 1 FROM registry_entries r WHERE r.CODISTAT = a.CODICE_ISTAT)
GROUP BY release, CODICE_ISTAT
