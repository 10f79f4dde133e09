-- Each municipality's counts in a release and the one before; 0 where absent.
WITH report AS (
  SELECT coalesce(s.release, a.release) AS release,
         coalesce(s.CODICE_COMUNE, a.CODICE_COMUNE) AS CODICE_COMUNE,
         CAST(coalesce(s.num_strade, 0) AS BIGINT) AS num_strade,
         CAST(coalesce(a.num_civici, 0) AS BIGINT) AS num_civici,
         CAST(coalesce(a.num_civici_con_coord, 0) AS BIGINT) AS num_civici_con_coord,
         coalesce(s.first_istat, '') AS CODICE_ISTAT
  FROM (SELECT release, CODICE_COMUNE, count(*) AS num_strade,
               arg_min_null(CODICE_ISTAT, source_line) AS first_istat
        FROM street_rows WHERE CODICE_COMUNE IS NOT NULL
        GROUP BY release, CODICE_COMUNE) s
  FULL OUTER JOIN
       (SELECT release, CODICE_COMUNE, count(*) AS num_civici,
               count(*) FILTER (WHERE COORD_X_COMUNE IS NOT NULL AND COORD_Y_COMUNE IS NOT NULL
                                AND COORD_X_COMUNE <> '' AND COORD_Y_COMUNE <> '') AS num_civici_con_coord
        FROM address_rows WHERE CODICE_COMUNE IS NOT NULL
        GROUP BY release, CODICE_COMUNE) a
  ON s.release = a.release AND s.CODICE_COMUNE = a.CODICE_COMUNE
),
labels AS (
  SELECT release FROM street_rows UNION SELECT release FROM address_rows
),
pairs AS (
  SELECT release, prev FROM (SELECT release, lag(release) OVER (ORDER BY release) AS prev FROM labels) WHERE prev IS NOT NULL
),
now AS (SELECT p.release, p.prev, r.* EXCLUDE (release, CODICE_ISTAT) FROM pairs p JOIN report r ON r.release = p.release),
before AS (SELECT p.release, p.prev, r.* EXCLUDE (release, CODICE_ISTAT) FROM pairs p JOIN report r ON r.release = p.prev)
SELECT coalesce(now.release, before.release) AS release, coalesce(now.prev, before.prev) AS previous_release,
       coalesce(now.CODICE_COMUNE, before.CODICE_COMUNE) AS CODICE_COMUNE,
       coalesce(before.num_strade, 0) AS strade_old, coalesce(now.num_strade, 0) AS strade_new,
       coalesce(before.num_civici, 0) AS civici_old, coalesce(now.num_civici, 0) AS civici_new,
       coalesce(before.num_civici_con_coord, 0) AS coord_old, coalesce(now.num_civici_con_coord, 0) AS coord_new
FROM now FULL OUTER JOIN before ON now.release = before.release AND now.CODICE_COMUNE = before.CODICE_COMUNE
