-- House numbers without a street id, or whose id names no street of the release.
SELECT release, CODICE_COMUNE, no_street_id, unknown_street FROM (
  SELECT a.release, a.CODICE_COMUNE,
         CAST(count(*) FILTER (WHERE a.PROGR_NAZIONALE IS NULL) AS BIGINT) AS no_street_id,
         CAST(count(*) FILTER (WHERE a.PROGR_NAZIONALE IS NOT NULL AND s.id IS NULL) AS BIGINT) AS unknown_street
  FROM address_rows a LEFT JOIN (SELECT DISTINCT release, PROGR_NAZIONALE AS id FROM street_rows) s
    ON a.release = s.release AND a.PROGR_NAZIONALE = s.id
  GROUP BY a.release, a.CODICE_COMUNE)
WHERE no_street_id > 0 OR unknown_street > 0
