WITH labels AS (
  SELECT release, row_number() OVER (ORDER BY release) AS place FROM (SELECT DISTINCT release FROM address_rows)
), contents AS (
  SELECT DISTINCT PROGR_CIVICO, PROGR_NAZIONALE, CODICE_COMUNE, CODICE_ISTAT, CIVICO, ESPONENTE, COORD_X_COMUNE, COORD_Y_COMUNE, place
  FROM address_rows JOIN labels USING (release)
), runs AS (
  SELECT *, place - row_number() OVER (
    PARTITION BY PROGR_CIVICO, PROGR_NAZIONALE, CODICE_COMUNE, CODICE_ISTAT, CIVICO, ESPONENTE, COORD_X_COMUNE, COORD_Y_COMUNE ORDER BY place) AS run
  FROM contents
), spans AS (
  SELECT PROGR_CIVICO, PROGR_NAZIONALE, CODICE_COMUNE, CODICE_ISTAT, CIVICO, ESPONENTE, COORD_X_COMUNE, COORD_Y_COMUNE,
    min(place) AS first, max(place) AS last
  FROM runs
  GROUP BY PROGR_CIVICO, PROGR_NAZIONALE, CODICE_COMUNE, CODICE_ISTAT, CIVICO, ESPONENTE, COORD_X_COMUNE, COORD_Y_COMUNE, run
)
SELECT s.* EXCLUDE (first, last), f.release AS valid_from, t.release AS valid_to
FROM spans s JOIN labels f ON f.place = s.first LEFT JOIN labels t ON t.place = s.last + 1
