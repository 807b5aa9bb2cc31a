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
firsts AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(first_day, '[0-9]{8}') THEN CAST(try_strptime(first_day, '%Y%m%d') AS DATE) END AS f FROM cohort
),
rows AS (
  SELECT client_id, CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}') THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END AS day, coalesce(subsession_length, 0) AS seconds,
    -- of the entries that repeat an engine and source, only the last one counts
    coalesce(list_sum(list_transform(
      list_filter(search_counts, lambda e, i: len(list_filter(search_counts[i + 1:],
        lambda x: x.engine IS NOT DISTINCT FROM e.engine AND x.source IS NOT DISTINCT FROM e.source)) = 0),
      lambda e: coalesce(e.count, 0)::HUGEINT)), 0) AS searches
  FROM main_summary
  WHERE client_id IS NOT NULL AND coalesce(subsession_length, 0) BETWEEN 0 AND 86400
),
changes AS (
  SELECT f, client_id, client_id IN (SELECT client_id FROM cohort) AS enrolled,
    sum(CASE WHEN day >= f THEN seconds ELSE -seconds END) / 3600.0 AS hours,
    sum(CASE WHEN day >= f THEN searches ELSE -searches END) AS searches
  FROM firsts JOIN rows ON day BETWEEN f - 7 AND f + 6
  GROUP BY f, client_id
  HAVING bool_or(day >= f) AND bool_or(day < f)
),
taking_part AS (
  SELECT * FROM changes c
  WHERE NOT enrolled OR f = (SELECT CASE WHEN regexp_full_match(first_day, '[0-9]{8}') THEN CAST(try_strptime(first_day, '%Y%m%d') AS DATE) END FROM cohort o WHERE o.client_id = c.client_id)
),
measured AS (
  SELECT f, client_id, enrolled, 'hours' AS measure, hours::DOUBLE AS change FROM taking_part
  UNION ALL
  SELECT f, client_id, enrolled, 'searches', searches::DOUBLE FROM taking_part
)
SELECT strftime(f, '%Y%m%d') AS first_day, m.measure,
  count(client_id) FILTER (enrolled) AS cohort_clients,
  count(client_id) FILTER (NOT enrolled) AS other_clients,
  avg(change) FILTER (enrolled) AS cohort_change,
  avg(change) FILTER (NOT enrolled) AS other_change,
  avg(change) FILTER (enrolled) - avg(change) FILTER (NOT enrolled) AS effect
FROM firsts CROSS JOIN (VALUES ('hours'), ('searches')) m(measure)
LEFT JOIN measured USING (f, measure)
WHERE f IS NOT NULL
GROUP BY f, m.measure
