-- House numbers and located ones per release under today's codes.
WITH succ AS (
  SELECT CODISTAT, min(CODISTAT_SUCCESSORE) AS s FROM registry_entries GROUP BY CODISTAT
), walk AS (
  WITH RECURSIVE w(start, cur, hops, path) AS (
    SELECT CODISTAT, CODISTAT, 0, [CODISTAT] FROM succ
    UNION ALL
    SELECT w.start, x.s, w.hops + 1, list_append(w.path, x.s)
    FROM w JOIN succ x ON x.CODISTAT = w.cur
    WHERE x.s IS NOT NULL AND NOT list_contains(w.path, x.s)
  ) SELECT * FROM w
), last_step AS (
  SELECT start, arg_max(cur, hops) AS cur, max(hops) AS hops FROM walk GROUP BY start
), resolved AS (
  SELECT l.start AS CODISTAT,
         CASE WHEN x.s IS NULL THEN l.cur END AS current_code,
         CAST(CASE WHEN x.s IS NULL THEN l.hops END AS INTEGER) AS hops
  FROM last_step l LEFT JOIN succ x ON x.CODISTAT = l.cur
)
SELECT release, current_code, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE regexp_matches(COORD_X_COMUNE, '[^\p{Zs}]') AND regexp_matches(COORD_Y_COMUNE, '[^\p{Zs}]')) AS BIGINT) AS located,
       CAST(count(*) FILTER (WHERE replaced) AS BIGINT) AS merged_rows
FROM (SELECT a.*, (m.current_code IS NOT NULL AND m.current_code <> a.CODICE_ISTAT) AS replaced,
             CASE WHEN m.current_code IS NOT NULL AND m.current_code <> a.CODICE_ISTAT THEN m.current_code
                  ELSE a.CODICE_ISTAT END AS current_code
      FROM address_rows a LEFT JOIN resolved m ON a.CODICE_ISTAT = m.CODISTAT)
GROUP BY release, current_code
