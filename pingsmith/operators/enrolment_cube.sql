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
e AS (SELECT DISTINCT geo, channel, os, client_id FROM enrol WHERE client_id IS NOT NULL)
SELECT geo, channel, os,
       grouping(geo) = 1 AS geo_total, grouping(channel) = 1 AS channel_total, grouping(os) = 1 AS os_total,
       count(DISTINCT client_id)::BIGINT AS clients
FROM e GROUP BY CUBE (geo, channel, os)
