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
)
SELECT u.client_id, c.first_day, u.submission_date, u.normalized_channel, u.os,
       u.is_default_browser, u.subsession_length, u.default_search_engine, u.search_counts
FROM main_summary u
JOIN cohort c ON u.client_id = c.client_id
WHERE u.submission_date_s3 > '20170101'
  AND CASE WHEN regexp_full_match(c.first_day, '[0-9]{8}') THEN CAST(try_strptime(c.first_day, '%Y%m%d') AS DATE) END IS NOT NULL
  AND CASE WHEN regexp_full_match(u.submission_date, '[0-9]{8}') THEN CAST(try_strptime(u.submission_date, '%Y%m%d') AS DATE) END IS NOT NULL
  AND date_diff('day', CASE WHEN regexp_full_match(u.submission_date, '[0-9]{8}') THEN CAST(try_strptime(u.submission_date, '%Y%m%d') AS DATE) END, CASE WHEN regexp_full_match(c.first_day, '[0-9]{8}') THEN CAST(try_strptime(c.first_day, '%Y%m%d') AS DATE) END) <= 14
