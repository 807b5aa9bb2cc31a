WITH days AS (
  SELECT client_id, CASE WHEN regexp_full_match(submission, '[0-9]{8}') THEN CAST(try_strptime(submission, '%Y%m%d') AS DATE) END AS day, max(addon_version) AS version
  FROM stored_enrolments
  WHERE client_id IS NOT NULL AND addon_version IS NOT NULL
  GROUP BY ALL
),
steps AS (
  SELECT client_id, day, lag(version) OVER (PARTITION BY client_id ORDER BY day) AS from_version, version AS to_version
  FROM days WHERE day IS NOT NULL
),
changes AS (SELECT * FROM steps WHERE from_version != to_version),
used AS (
  SELECT client_id, CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}') THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END AS day, coalesce(subsession_length, 0) AS seconds
  FROM main_summary WHERE coalesce(subsession_length, 0) BETWEEN 0 AND 86400
),
hours AS (
  SELECT c.*,
    coalesce((SELECT sum(seconds) FROM used u WHERE u.client_id = c.client_id AND u.day BETWEEN c.day - 7 AND c.day - 1), 0) / 3600 AS before,
    coalesce((SELECT sum(seconds) FROM used u WHERE u.client_id = c.client_id AND u.day BETWEEN c.day AND c.day + 6), 0) / 3600 AS after
  FROM changes c
)
SELECT from_version, to_version, count(*) AS changes, count(DISTINCT client_id) AS clients,
  avg(before) AS hours_before, avg(after) AS hours_after
FROM hours GROUP BY from_version, to_version
