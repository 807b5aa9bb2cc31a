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
active AS (SELECT DISTINCT submission_date_s3 AS day, client_id FROM main_summary WHERE client_id IS NOT NULL),
days AS (SELECT DISTINCT submission_date_s3 AS day FROM main_summary),
counts AS (
  SELECT a.day, count(*) AS active_clients, count(c.client_id) AS cohort_active
  FROM active a LEFT JOIN cohort c ON a.client_id = c.client_id GROUP BY a.day
)
SELECT d.day, coalesce(active_clients, 0)::BIGINT AS active_clients, coalesce(cohort_active, 0)::BIGINT AS cohort_active,
       CASE WHEN coalesce(active_clients, 0) > 0 THEN cohort_active / active_clients END AS cohort_share
FROM days d LEFT JOIN counts USING (day)
