-- Street types per release folded over case and spaces, with their raw spellings.
SELECT release, street_type, streets, variants, CAST(len(variants) AS INTEGER) AS variant_count
FROM (
  SELECT release, street_type, CAST(count(*) AS BIGINT) AS streets,
         coalesce(list_sort(list(DISTINCT DUG) FILTER (WHERE DUG IS NOT NULL)), []) AS variants
  FROM (SELECT release, DUG, upper(trim(regexp_replace(DUG, '\s+', ' ', 'g'))) AS street_type FROM street_rows)
  GROUP BY release, street_type)
