-- Street rows per release and non-null municipality code.
SELECT release, CODICE_COMUNE, CAST(count(*) AS BIGINT) AS num_strade
FROM street_rows WHERE CODICE_COMUNE IS NOT NULL
GROUP BY release, CODICE_COMUNE
