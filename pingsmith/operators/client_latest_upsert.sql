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
last AS (SELECT client_id, max(day) AS last_seen, count(DISTINCT day)::BIGINT AS days_seen FROM e GROUP BY client_id),
ranked AS (
  SELECT e.client_id, e.geo, e.locale, e.channel, e.os, e.addon_version,
         row_number() OVER (PARTITION BY e.client_id ORDER BY e.geo DESC NULLS LAST, e.locale DESC NULLS LAST,
                            e.channel DESC NULLS LAST, e.os DESC NULLS LAST, e.addon_version DESC NULLS LAST) AS rn
  FROM e JOIN last l ON e.client_id = l.client_id AND e.day = l.last_seen
)
SELECT r.client_id, l.last_seen, r.geo, r.locale, r.channel, r.os, r.addon_version, l.days_seen
FROM ranked r JOIN last l ON r.client_id = l.client_id WHERE r.rn = 1
