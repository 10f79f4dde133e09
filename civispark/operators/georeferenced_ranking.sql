-- Named municipalities by located house numbers: every registry entry of the code.
WITH located AS (
  SELECT release, CODICE_COMUNE, CODICE_ISTAT, count(*) AS civici_georeferenziati
  FROM address_rows
  WHERE regexp_matches(COORD_X_COMUNE, '[^\p{Zs}]') AND regexp_matches(COORD_Y_COMUNE, '[^\p{Zs}]')
  GROUP BY release, CODICE_COMUNE, CODICE_ISTAT
), ranking AS (
  SELECT g.release, r.DENOMINAZIONE_IT AS comune, r.SIGLAPROVINCIA AS provincia, r.CODISTAT,
         g.CODICE_ISTAT, CAST(g.civici_georeferenziati AS BIGINT) AS civici_georeferenziati
  FROM located g JOIN registry_entries r ON g.CODICE_ISTAT = r.CODISTAT
)
SELECT * FROM ranking
