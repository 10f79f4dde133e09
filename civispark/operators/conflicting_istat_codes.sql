-- Municipalities whose street rows carry different codes, or a null next to a code.
SELECT release, CODICE_COMUNE, first_code, codes, null_rows FROM (
  SELECT release, CODICE_COMUNE, arg_min_null(CODICE_ISTAT, source_line) AS first_code,
         list_sort(list(DISTINCT CODICE_ISTAT) FILTER (WHERE CODICE_ISTAT IS NOT NULL)) AS codes,
         count(DISTINCT CODICE_ISTAT) AS n_codes,
         CAST(count(*) FILTER (WHERE CODICE_ISTAT IS NULL) AS BIGINT) AS null_rows
  FROM street_rows WHERE CODICE_COMUNE IS NOT NULL GROUP BY release, CODICE_COMUNE)
WHERE n_codes > 1 OR (n_codes >= 1 AND null_rows > 0)
