-- House-number rows identical in every column, seen more than once.
SELECT PROGR_CIVICO, release, PROGR_NAZIONALE, CODICE_COMUNE, CODICE_ISTAT, CIVICO, ESPONENTE, COORD_X_COMUNE, COORD_Y_COMUNE, received_at, CAST(count(*) AS BIGINT) AS copies
FROM address_rows GROUP BY PROGR_CIVICO, release, PROGR_NAZIONALE, CODICE_COMUNE, CODICE_ISTAT, CIVICO, ESPONENTE, COORD_X_COMUNE, COORD_Y_COMUNE, received_at HAVING count(*) > 1
