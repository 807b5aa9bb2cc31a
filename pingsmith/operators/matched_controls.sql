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
firsts AS (SELECT client_id, CASE WHEN regexp_full_match(first_day, '[0-9]{8}') THEN CAST(try_strptime(first_day, '%Y%m%d') AS DATE) END AS f FROM cohort),
rows AS (
  SELECT client_id, CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}') THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END AS day, coalesce(subsession_length, 0) AS seconds,
    -- NULL is the lowest value, then texts in binary order
    (CASE WHEN normalized_channel IS NULL THEN '0' ELSE '1' || normalized_channel END, CASE WHEN os IS NULL THEN '0' ELSE '1' || os END) AS kind
  FROM main_summary
  WHERE client_id IS NOT NULL AND coalesce(subsession_length, 0) BETWEEN 0 AND 86400
),
around AS (
  SELECT f, r.client_id, max(kind) FILTER (day < f) AS kind,
    coalesce(sum(seconds) FILTER (day < f), 0)::BIGINT AS before, coalesce(sum(seconds) FILTER (day >= f), 0)::BIGINT AS after
  FROM (SELECT DISTINCT f FROM firsts) JOIN rows r ON day BETWEEN f - 7 AND f + 6
  GROUP BY f, r.client_id
  HAVING bool_or(day < f)
),
others AS (SELECT * FROM around WHERE client_id NOT IN (SELECT client_id FROM cohort)),
pairs AS (
  SELECT a.client_id, a.f, a.before, a.after, o.client_id AS control_id, o.before AS control_before, o.after AS control_after,
    row_number() OVER (PARTITION BY a.client_id ORDER BY abs(a.before - o.before), o.client_id) AS place
  FROM around a JOIN firsts USING (client_id, f) LEFT JOIN others o ON o.f = a.f AND o.kind = a.kind
)
SELECT client_id, strftime(f, '%Y%m%d') AS first_day, control_id, before AS seconds_before, after AS seconds_after,
  control_before AS control_seconds_before, control_after AS control_seconds_after
FROM pairs WHERE place = 1
