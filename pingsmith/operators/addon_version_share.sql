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
e AS (SELECT * FROM enrol WHERE client_id IS NOT NULL),
per_day AS (SELECT day, count(DISTINCT client_id) AS n FROM e GROUP BY day)
SELECT e.day, e.addon_version, count(DISTINCT e.client_id)::BIGINT AS clients,
       count(DISTINCT e.client_id) / any_value(p.n) AS share
FROM e JOIN per_day p ON e.day = p.day
GROUP BY e.day, e.addon_version
