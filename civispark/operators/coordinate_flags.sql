-- Rows per release located under the untrimmed and the trimmed rule.
SELECT release, rows, located_report, located_ranking, located_report - located_ranking AS report_only
FROM (SELECT release, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(*) FILTER (WHERE COORD_X_COMUNE IS NOT NULL AND COORD_Y_COMUNE IS NOT NULL AND COORD_X_COMUNE <> '' AND COORD_Y_COMUNE <> '') AS BIGINT) AS located_report,
             CAST(count(*) FILTER (WHERE regexp_matches(COORD_X_COMUNE, '[^\p{Zs}]') AND regexp_matches(COORD_Y_COMUNE, '[^\p{Zs}]')) AS BIGINT) AS located_ranking
      FROM address_rows GROUP BY release)
