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
daily AS (
  SELECT client_id, CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}') THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END AS d, sum(coalesce(subsession_length, 0)) AS seconds
  FROM main_summary WHERE client_id IS NOT NULL GROUP BY 1, 2
),
j AS (SELECT p.client_id, p.first_day, date_diff('day', p.d0, d.d) AS off, d.seconds
      FROM pop p LEFT JOIN daily d ON p.client_id = d.client_id)
SELECT client_id, first_day,
       count_if(coalesce(off < 0 AND off >= -7, false))::BIGINT AS days_before,
       coalesce(sum(CASE WHEN off < 0 AND off >= -7 THEN seconds END), 0)::DOUBLE / 3600 AS hours_before,
       count_if(coalesce(off >= 0 AND off < 7, false))::BIGINT AS days_after,
       coalesce(sum(CASE WHEN off >= 0 AND off < 7 THEN seconds END), 0)::DOUBLE / 3600 AS hours_after
FROM j GROUP BY client_id, first_day
