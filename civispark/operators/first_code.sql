-- The code on each municipality's street row with the smallest source_line.
SELECT release, CODICE_COMUNE, arg_min_null(CODICE_ISTAT, source_line) AS CODICE_ISTAT
FROM street_rows WHERE CODICE_COMUNE IS NOT NULL
GROUP BY release, CODICE_COMUNE
