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
enrolled AS (SELECT DISTINCT client_id FROM enrol WHERE client_id IS NOT NULL),
stages AS (
  SELECT 'enrolled' AS stage, (SELECT count(*) FROM enrolled) AS clients
  UNION ALL SELECT 'installed', count(DISTINCT client_id) FROM exp WHERE event = 'addonInstalled' AND client_id IN (SELECT client_id FROM enrolled)
  UNION ALL SELECT 'enabled', count(DISTINCT client_id) FROM exp WHERE event = 'addonEnabled' AND client_id IN (SELECT client_id FROM enrolled)
  UNION ALL SELECT 'uninstalled', count(DISTINCT client_id) FROM exp WHERE event = 'addonUninstalled' AND client_id IN (SELECT client_id FROM enrolled)
)
SELECT stage, clients::BIGINT AS clients,
       CASE WHEN (SELECT count(*) FROM enrolled) > 0 THEN clients / (SELECT count(*) FROM enrolled) END AS share
FROM stages
