WITH labels AS (
  SELECT release, lag(release) OVER (ORDER BY release) AS previous FROM (SELECT DISTINCT release FROM address_rows)
), spaces AS (
  SELECT '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' AS pattern
), tidy AS (
  SELECT DISTINCT release, PROGR_NAZIONALE, PROGR_CIVICO,
    translate(regexp_replace(CIVICO, pattern, '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS civico,
    translate(regexp_replace(coalesce(ESPONENTE, ''), pattern, '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS esponente
  FROM address_rows, spaces
  WHERE PROGR_NAZIONALE IS NOT NULL AND regexp_matches(CIVICO, '[1-9]')
), ids AS (
  SELECT release, PROGR_NAZIONALE, civico, esponente, list_sort(list(PROGR_CIVICO)) AS ids FROM tidy GROUP BY ALL
)
SELECT n.release, n.PROGR_NAZIONALE, n.civico, n.esponente, o.ids AS old_ids, n.ids AS new_ids
FROM ids n JOIN labels l ON l.release = n.release
JOIN ids o ON o.release = l.previous AND o.PROGR_NAZIONALE = n.PROGR_NAZIONALE AND o.civico = n.civico AND o.esponente = n.esponente
WHERE NOT list_has_any(o.ids, n.ids)
