WITH rows AS (
  SELECT *, row_number() OVER (
    PARTITION BY release, PROGR_CIVICO
    ORDER BY received_at DESC, PROGR_NAZIONALE DESC NULLS LAST, CODICE_COMUNE DESC NULLS LAST, CODICE_ISTAT DESC NULLS LAST,
      CIVICO DESC NULLS LAST, ESPONENTE DESC NULLS LAST, COORD_X_COMUNE DESC NULLS LAST, COORD_Y_COMUNE DESC NULLS LAST) AS place
  FROM address_rows
), streets AS (
  SELECT release, PROGR_NAZIONALE, DUG, DENOMINAZIONE, row_number() OVER (PARTITION BY release, PROGR_NAZIONALE ORDER BY source_line) AS place
  FROM street_rows
), towns AS (
  SELECT CODISTAT, DENOMINAZIONE_IT, SIGLAPROVINCIA,
    row_number() OVER (PARTITION BY CODISTAT ORDER BY DENOMINAZIONE_IT NULLS FIRST, SIGLAPROVINCIA NULLS FIRST) AS place
  FROM registry_entries
), numbers AS (
  SELECT *,
    CASE WHEN regexp_full_match(COORD_X_COMUNE, '-?[0-9]+([.,][0-9]+)?') THEN try_cast(replace(COORD_X_COMUNE, ',', '.') AS DOUBLE) END AS x,
    CASE WHEN regexp_full_match(COORD_Y_COMUNE, '-?[0-9]+([.,][0-9]+)?') THEN try_cast(replace(COORD_Y_COMUNE, ',', '.') AS DOUBLE) END AS y
  FROM rows WHERE place = 1
)
SELECT n.release, n.PROGR_CIVICO, n.CODICE_COMUNE, s.DUG, s.DENOMINAZIONE, n.CIVICO, n.ESPONENTE,
  t.DENOMINAZIONE_IT AS comune, t.SIGLAPROVINCIA AS provincia,
  CASE WHEN abs(x) <= 180 THEN x END AS longitude, CASE WHEN abs(y) <= 90 THEN y END AS latitude
FROM numbers n
LEFT JOIN streets s ON s.release = n.release AND s.PROGR_NAZIONALE = n.PROGR_NAZIONALE AND s.place = 1
LEFT JOIN towns t ON t.CODISTAT = n.CODICE_ISTAT AND t.place = 1
