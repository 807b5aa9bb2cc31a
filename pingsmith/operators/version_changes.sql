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
per_day AS (
  SELECT client_id, day, max(addon_version COLLATE "binary") AS version FROM enrol
  WHERE client_id IS NOT NULL AND addon_version IS NOT NULL GROUP BY client_id, day
),
w AS (SELECT client_id, day, version, lag(version) OVER (PARTITION BY client_id ORDER BY day) AS from_version FROM per_day)
SELECT client_id, day, from_version, version AS to_version FROM w
WHERE from_version IS NOT NULL AND from_version <> version
