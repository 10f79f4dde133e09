-- Streets added, removed or renamed between consecutive releases.
WITH names AS (
  SELECT release, PROGR_NAZIONALE, arg_min_null(DENOMINAZIONE, source_line) AS name
  FROM street_rows GROUP BY release, PROGR_NAZIONALE
),
pairs AS (
  SELECT release, prev FROM (SELECT release, lag(release) OVER (ORDER BY release) AS prev
                             FROM (SELECT DISTINCT release FROM street_rows)) WHERE prev IS NOT NULL
),
now AS (SELECT p.release, n.PROGR_NAZIONALE, n.name FROM pairs p JOIN names n ON n.release = p.release),
before AS (SELECT p.release, n.PROGR_NAZIONALE, n.name FROM pairs p JOIN names n ON n.release = p.prev)
SELECT * FROM (
  SELECT coalesce(now.release, before.release) AS release,
         coalesce(now.PROGR_NAZIONALE, before.PROGR_NAZIONALE) AS PROGR_NAZIONALE,
         CASE WHEN before.release IS NULL THEN 'added' WHEN now.release IS NULL THEN 'removed'
              WHEN before.name IS DISTINCT FROM now.name THEN 'renamed' END AS change,
         before.name AS old_name, now.name AS new_name
  FROM now FULL OUTER JOIN before ON now.release = before.release AND now.PROGR_NAZIONALE = before.PROGR_NAZIONALE)
WHERE change IS NOT NULL
