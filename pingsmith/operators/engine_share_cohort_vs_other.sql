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
rows AS (
  SELECT row_number() OVER () AS rid, * FROM main_summary
),
entries AS (
  SELECT rid, submission_date_s3 AS day, client_id,
         unnest(search_counts) AS e, generate_subscripts(search_counts, 1) AS pos
  FROM rows
  WHERE len(search_counts) > 0
),
last_entries AS (
  SELECT rid, day, client_id, e.engine AS engine, e.source AS source, coalesce(e.count, 0) AS cnt
  FROM entries
  QUALIFY row_number() OVER (PARTITION BY rid, e.engine, e.source ORDER BY pos DESC) = 1
),
tagged AS (
  SELECT l.day, CASE WHEN c.client_id IS NULL THEN 'other' ELSE 'cohort' END AS cohort, l.engine, l.cnt
  FROM last_entries l LEFT JOIN cohort c ON l.client_id = c.client_id
  WHERE l.client_id IS NOT NULL AND l.engine IS NOT NULL
),
totals AS (
  SELECT day, cohort, engine, sum(cnt) AS searches FROM tagged GROUP BY day, cohort, engine HAVING sum(cnt) > 0
)
SELECT day, cohort, engine, searches::BIGINT AS searches,
       searches / sum(searches) OVER (PARTITION BY day, cohort) AS share
FROM totals
