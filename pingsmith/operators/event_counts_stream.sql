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
)
SELECT day, event, count(*)::BIGINT AS events, count(DISTINCT client_id)::BIGINT AS clients
FROM exp GROUP BY day, event
