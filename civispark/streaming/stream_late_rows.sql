-- Rows per release, those received after the earliest arrival of a greater
-- release, and the arrival span.
WITH firsts AS (SELECT release, min(received_at) AS f FROM address_rows GROUP BY release),
limits AS (SELECT a.release, (SELECT min(b.f) FROM firsts b WHERE b.release > a.release) AS lim FROM firsts a)
SELECT r.release, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE r.received_at > l.lim) AS BIGINT) AS late_rows,
       min(r.received_at) AS first_received, max(r.received_at) AS last_received
FROM address_rows r JOIN limits l ON r.release = l.release GROUP BY r.release
