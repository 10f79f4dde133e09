-- For each catalog release and the delivered one: the latest earlier candidate and
-- the latest other candidate.
WITH catalog AS (
  SELECT DISTINCT regexp_extract(path, '^report/report_comuni_([0-9]{8})\.csv$', 1) AS release
  FROM report_listing WHERE regexp_extract(path, '^report/report_comuni_([0-9]{8})\.csv$', 1) <> ''
),
current AS (SELECT release FROM catalog UNION SELECT '20270104')
SELECT c.release,
       (SELECT max(k.release) FROM catalog k WHERE k.release < c.release) AS previous_earlier,
       (SELECT max(k.release) FROM catalog k WHERE k.release <> c.release) AS previous_any
FROM current c
