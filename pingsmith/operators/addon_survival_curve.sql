WITH exp AS (
  SELECT clientId AS client_id, meta.submissionDate AS date, submissionDate AS day, payload.payload.event AS event
  FROM pings
  WHERE docType = 'testpilottest' AND appName = 'Firefox'
    AND payload.test = 'testpilot@partner.example' AND payload.payload.event IS NOT NULL AND clientId IS NOT NULL
),
cohort AS (
  SELECT client_id, min(date) AS first_day
  FROM exp
  WHERE client_id IN (
    SELECT clientId FROM pings
    WHERE docType = 'testpilot' AND appName = 'Firefox' AND payload.test = '@testpilot-addon'
      AND payload.events[1].object = 'testpilot@partner.example' AND clientId IS NOT NULL
  )
  GROUP BY client_id
),
heard AS (
  SELECT client_id, CASE WHEN regexp_full_match(day, '[0-9]{8}') THEN CAST(try_strptime(day, '%Y%m%d') AS DATE) END AS day, event = 'addonUninstalled' AS gone FROM exp
  UNION ALL
  SELECT client_id, CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}') THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END, false FROM main_summary
),
ended AS (
  SELECT CASE WHEN regexp_full_match(any_value(first_day), '[0-9]{8}') THEN CAST(try_strptime(any_value(first_day), '%Y%m%d') AS DATE) END AS first, min(day) FILTER (gone) AS uninstalled, max(day) AS last
  FROM cohort JOIN heard USING (client_id)
  GROUP BY client_id
),
population AS (
  SELECT greatest(date_diff('day', first, coalesce(uninstalled, last)), 0)::BIGINT AS days, uninstalled IS NOT NULL AS gone
  FROM ended WHERE first IS NOT NULL AND coalesce(uninstalled, last) IS NOT NULL
),
counts AS (
  SELECT days, (SELECT count(*) FROM population p WHERE p.days >= d.days) AS at_risk,
    count(*) FILTER (gone) AS uninstalled, count(*) FILTER (NOT gone) AS lost
  FROM population d GROUP BY days
)
SELECT days, at_risk, uninstalled, lost,
  (SELECT product(1 - c.uninstalled / c.at_risk) FROM counts c WHERE c.days <= counts.days) AS survival
FROM counts
