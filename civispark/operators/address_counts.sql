-- House numbers, and those with both coordinates non-null and non-empty, per
-- release and non-null municipality code.
SELECT release, CODICE_COMUNE, CAST(count(*) AS BIGINT) AS num_civici,
       CAST(count(*) FILTER (WHERE COORD_X_COMUNE IS NOT NULL AND COORD_Y_COMUNE IS NOT NULL AND COORD_X_COMUNE <> '' AND COORD_Y_COMUNE <> '') AS BIGINT) AS num_civici_con_coord
FROM address_rows WHERE CODICE_COMUNE IS NOT NULL
GROUP BY release, CODICE_COMUNE
