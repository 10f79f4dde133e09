-- House numbers added, removed, or that gained or lost coordinates.
WITH state AS (
  SELECT release, PROGR_CIVICO, bool_or(COORD_X_COMUNE IS NOT NULL AND COORD_Y_COMUNE IS NOT NULL AND COORD_X_COMUNE <> '' AND COORD_Y_COMUNE <> '') AS located FROM address_rows GROUP BY release, PROGR_CIVICO
),
pairs AS (
  SELECT release, prev FROM (SELECT release, lag(release) OVER (ORDER BY release) AS prev
                             FROM (SELECT DISTINCT release FROM address_rows)) WHERE prev IS NOT NULL
),
now AS (SELECT p.release, s.PROGR_CIVICO, s.located FROM pairs p JOIN state s ON s.release = p.release),
before AS (SELECT p.release, s.PROGR_CIVICO, s.located FROM pairs p JOIN state s ON s.release = p.prev)
SELECT * FROM (
  SELECT coalesce(now.release, before.release) AS release, coalesce(now.PROGR_CIVICO, before.PROGR_CIVICO) AS PROGR_CIVICO,
         CASE WHEN before.release IS NULL THEN 'added' WHEN now.release IS NULL THEN 'removed'
              WHEN now.located AND NOT before.located THEN 'gained_coordinates'
              WHEN before.located AND NOT now.located THEN 'lost_coordinates' END AS change
  FROM now FULL OUTER JOIN before ON now.release = before.release AND now.PROGR_CIVICO = before.PROGR_CIVICO)
WHERE change IS NOT NULL
