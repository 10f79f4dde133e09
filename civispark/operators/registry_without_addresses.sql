SELECT r.release, c.CODISTAT, c.names
FROM (SELECT DISTINCT release FROM address_rows) r
CROSS JOIN (
  SELECT CODISTAT, list_sort(list(DISTINCT DENOMINAZIONE_IT)) AS names
  FROM registry_entries WHERE DATACESSAZIONE IS NULL GROUP BY CODISTAT
) c
WHERE NOT EXISTS (SELECT 1 FROM address_rows a WHERE a.release = r.release AND a.CODICE_ISTAT = c.CODISTAT)
