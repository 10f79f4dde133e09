-- Physical rows per release in both tables, and those with a null municipality code.
WITH a AS (SELECT release, count(*) AS t, count(*) FILTER (WHERE CODICE_COMUNE IS NULL) AS n FROM address_rows GROUP BY release),
s AS (SELECT release, count(*) AS t, count(*) FILTER (WHERE CODICE_COMUNE IS NULL) AS n FROM street_rows GROUP BY release)
SELECT coalesce(a.release, s.release) AS release,
       CAST(coalesce(a.t, 0) AS BIGINT) AS address_rows_total, CAST(coalesce(a.n, 0) AS BIGINT) AS address_null_code,
       CAST(coalesce(s.t, 0) AS BIGINT) AS street_rows_total, CAST(coalesce(s.n, 0) AS BIGINT) AS street_null_code
FROM a FULL OUTER JOIN s ON a.release = s.release
