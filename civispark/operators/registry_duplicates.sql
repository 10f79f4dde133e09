-- Registry codes with more than one entry, and their names sorted.
SELECT CODISTAT, CAST(count(*) AS BIGINT) AS entries,
       list_sort(list(DENOMINAZIONE_IT) FILTER (WHERE DENOMINAZIONE_IT IS NOT NULL)) AS names
FROM registry_entries GROUP BY CODISTAT HAVING count(*) > 1
