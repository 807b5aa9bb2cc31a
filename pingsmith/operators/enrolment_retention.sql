WITH enrol AS (
  SELECT
    clientId AS client_id,
    creationDate AS creation_date,
    meta.geoCountry AS geo,
    environment.settings.locale AS locale,
    meta.normalizedChannel AS channel,
    meta.os AS os,
    environment.settings.telemetryEnabled AS telemetry_enabled,
    map_contains(environment.addons.activeAddons, 'testpilot@partner.example') AS has_addon,
    environment.addons.activeAddons['testpilot@partner.example'].version AS addon_version,
    payload.events[1].event AS event,
    payload.events[1].object AS event_object,
    payload.test AS test,
    submissionDate AS day
  FROM pings
  WHERE docType = 'testpilot' AND appName = 'Firefox'
    AND payload.test = '@testpilot-addon'
    AND payload.events[1].object = 'testpilot@partner.example'
),
exp AS (
  SELECT
    clientId AS client_id,
    payload.payload.sessionId AS session_id,
    payload.payload.subsessionId AS subsession_id,
    meta.submissionDate AS date,
    creationDate AS client_timestamp,
    meta.geoCountry AS geo,
    environment.settings.locale AS locale,
    meta.normalizedChannel AS channel,
    meta.os AS os,
    environment.settings.telemetryEnabled AS telemetry_enabled,
    map_contains(environment.addons.activeAddons, 'testpilot@partner.example') AS has_addon,
    environment.addons.activeAddons['testpilot@partner.example'].version AS addon_version,
    payload.payload.event AS event,
    payload.payload.contentSearch AS content_search_engine,
    payload.test AS test,
    submissionDate AS day
  FROM pings
  WHERE docType = 'testpilottest' AND appName = 'Firefox'
    AND payload.test = 'testpilot@partner.example'
    AND payload.payload.event IS NOT NULL
),
cohort AS (
  SELECT client_id, min(date) AS first_day
  FROM exp
  WHERE client_id IS NOT NULL
    AND client_id IN (SELECT client_id FROM enrol WHERE client_id IS NOT NULL)
  GROUP BY client_id
),
pop AS (SELECT client_id, first_day, CASE WHEN regexp_full_match(first_day, '[0-9]{8}') THEN CAST(try_strptime(first_day, '%Y%m%d') AS DATE) END AS d0 FROM cohort WHERE CASE WHEN regexp_full_match(first_day, '[0-9]{8}') THEN CAST(try_strptime(first_day, '%Y%m%d') AS DATE) END IS NOT NULL),
sizes AS (SELECT first_day, count(*)::BIGINT AS cohort_size FROM pop GROUP BY first_day),
grid AS (SELECT first_day, cohort_size, unnest(range(0, 15)) AS "offset" FROM sizes),
hits AS (
  SELECT p.first_day, date_diff('day', p.d0, CASE WHEN regexp_full_match(u.submission_date_s3, '[0-9]{8}') THEN CAST(try_strptime(u.submission_date_s3, '%Y%m%d') AS DATE) END) AS "offset", count(DISTINCT p.client_id) AS retained
  FROM pop p JOIN main_summary u ON u.client_id = p.client_id
  GROUP BY 1, 2
)
SELECT g.first_day, g."offset"::BIGINT AS "offset", g.cohort_size, coalesce(h.retained, 0)::BIGINT AS retained,
       coalesce(h.retained, 0) / g.cohort_size AS rate
FROM grid g LEFT JOIN hits h ON g.first_day = h.first_day AND g."offset" = h."offset"
