-- Lines of each release's ranking file: header, then rows in ranking order.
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
SELECT release, CAST(1 AS BIGINT) AS line_no, 'comune,provincia,CODISTAT,CODICE_ISTAT,civici_georeferenziati' AS line
FROM (SELECT DISTINCT release FROM ranking)
UNION ALL
SELECT release, CAST(row_number() OVER (PARTITION BY release ORDER BY civici_georeferenziati DESC,
                     CODICE_ISTAT ASC NULLS FIRST, comune ASC NULLS FIRST, provincia ASC NULLS FIRST) + 1 AS BIGINT),
       CASE WHEN CAST(comune AS VARCHAR) IS NULL THEN '' WHEN regexp_matches(CAST(comune AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(comune AS VARCHAR), '"', '""') || '"' ELSE CAST(comune AS VARCHAR) END || ',' || CASE WHEN CAST(provincia AS VARCHAR) IS NULL THEN '' WHEN regexp_matches(CAST(provincia AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(provincia AS VARCHAR), '"', '""') || '"' ELSE CAST(provincia AS VARCHAR) END || ',' || CASE WHEN CAST(CODISTAT AS VARCHAR) IS NULL THEN '' WHEN regexp_matches(CAST(CODISTAT AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(CODISTAT AS VARCHAR), '"', '""') || '"' ELSE CAST(CODISTAT AS VARCHAR) END || ',' || CASE WHEN CAST(CODICE_ISTAT AS VARCHAR) IS NULL THEN '' WHEN regexp_matches(CAST(CODICE_ISTAT AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(CODICE_ISTAT AS VARCHAR), '"', '""') || '"' ELSE CAST(CODICE_ISTAT AS VARCHAR) END || ',' || CASE WHEN CAST(civici_georeferenziati AS VARCHAR) IS NULL THEN '' WHEN regexp_matches(CAST(civici_georeferenziati AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(civici_georeferenziati AS VARCHAR), '"', '""') || '"' ELSE CAST(civici_georeferenziati AS VARCHAR) END
FROM ranking
