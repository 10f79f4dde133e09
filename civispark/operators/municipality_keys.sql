-- Distinct non-null municipality codes per release and where they occur.
WITH s AS (SELECT DISTINCT release, CODICE_COMUNE FROM street_rows WHERE CODICE_COMUNE IS NOT NULL),
a AS (SELECT DISTINCT release, CODICE_COMUNE FROM address_rows WHERE CODICE_COMUNE IS NOT NULL)
SELECT coalesce(s.release, a.release) AS release, coalesce(s.CODICE_COMUNE, a.CODICE_COMUNE) AS CODICE_COMUNE,
       s.release IS NOT NULL AS in_streets, a.release IS NOT NULL AS in_addresses
FROM s FULL OUTER JOIN a ON s.release = a.release AND s.CODICE_COMUNE = a.CODICE_COMUNE
