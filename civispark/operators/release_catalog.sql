-- Releases with a report file directly in report/, and how many files name them.
SELECT release, CAST(count(*) AS BIGINT) AS files FROM (
  SELECT regexp_extract(path, '^report/report_comuni_([0-9]{8})\.csv$', 1) AS release FROM report_listing)
WHERE release <> '' GROUP BY release
