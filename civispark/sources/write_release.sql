-- Rows and located rows per release, as a release-partitioned store holds them.
SELECT release, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE COORD_X_COMUNE IS NOT NULL AND COORD_Y_COMUNE IS NOT NULL AND COORD_X_COMUNE <> '' AND COORD_Y_COMUNE <> '') AS BIGINT) AS located_report
FROM address_rows GROUP BY release
