WITH rows_in AS (
  SELECT release, 'addresses' AS kind, received_at FROM address_rows
  UNION ALL SELECT release, 'streets', received_at FROM street_rows
), volumes AS (
  SELECT release, kind, received_at, CAST(received_at AS DATE) AS received_day, count(*) AS rows FROM rows_in GROUP BY ALL
)
SELECT *, CAST(sum(rows) OVER (PARTITION BY release, kind, received_day) AS BIGINT) AS day_rows FROM volumes
