WITH exp AS (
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
t AS (
  SELECT *, CASE WHEN regexp_full_match(client_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') AND try_strptime(client_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL
                 THEN try_strptime(client_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') END AS ct
  FROM exp WHERE client_id IS NOT NULL
)
SELECT client_id, day, count(*)::BIGINT AS events, count(ct)::BIGINT AS timed,
       min(ct) AS first_client_time, max(ct) AS last_client_time,
       count_if(coalesce(CAST(ct AS DATE) < CASE WHEN regexp_full_match(day, '[0-9]{8}') THEN CAST(try_strptime(day, '%Y%m%d') AS DATE) END, false))::BIGINT AS late_events
FROM t GROUP BY client_id, day
