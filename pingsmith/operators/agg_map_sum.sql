SELECT client_id, submission_date, search_counts FROM (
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
win AS (
  SELECT row_number() OVER () AS rid, u.client_id, u.submission_date, u.normalized_channel, u.os,
         u.is_default_browser, u.subsession_length, u.default_search_engine, u.search_counts
  FROM main_summary u
  JOIN cohort c ON u.client_id = c.client_id
  WHERE u.submission_date_s3 > '20170101'
    AND CASE WHEN regexp_full_match(c.first_day, '[0-9]{8}') THEN CAST(try_strptime(c.first_day, '%Y%m%d') AS DATE) END IS NOT NULL
    AND CASE WHEN regexp_full_match(u.submission_date, '[0-9]{8}') THEN CAST(try_strptime(u.submission_date, '%Y%m%d') AS DATE) END IS NOT NULL
    AND date_diff('day', CASE WHEN regexp_full_match(u.submission_date, '[0-9]{8}') THEN CAST(try_strptime(u.submission_date, '%Y%m%d') AS DATE) END, CASE WHEN regexp_full_match(c.first_day, '[0-9]{8}') THEN CAST(try_strptime(c.first_day, '%Y%m%d') AS DATE) END) <= 14
),
attrs AS (
  SELECT client_id, submission_date, normalized_channel, os, default_search_engine
  FROM win
  QUALIFY row_number() OVER (PARTITION BY client_id, submission_date
      ORDER BY normalized_channel DESC NULLS LAST, os DESC NULLS LAST, default_search_engine DESC NULLS LAST) = 1
),
base AS (
  SELECT client_id, submission_date,
         count_if(is_default_browser) AS n_true,
         count_if(NOT is_default_browser) AS n_false,
         count_if(is_default_browser IS NULL) AS n_null,
         sum(coalesce(subsession_length, 0))::DOUBLE / 3600 AS session_hours
  FROM win GROUP BY client_id, submission_date
),
entries AS (
  SELECT rid, client_id, submission_date, unnest(search_counts) AS e, generate_subscripts(search_counts, 1) AS pos
  FROM win WHERE len(search_counts) > 0
),
last_entries AS (
  SELECT client_id, submission_date, e.engine AS engine, e.source AS source, coalesce(e.count, 0) AS cnt
  FROM entries
  QUALIFY row_number() OVER (PARTITION BY rid, e.engine, e.source ORDER BY pos DESC) = 1
),
totals AS (
  SELECT client_id, submission_date, engine, source, sum(cnt)::BIGINT AS searches
  FROM last_entries GROUP BY ALL HAVING sum(cnt) > 0
),
maps AS (
  SELECT client_id, submission_date,
         map_from_entries(list(({'engine': engine, 'source': source}, searches) ORDER BY engine, source)) AS search_counts
  FROM totals GROUP BY client_id, submission_date
)
SELECT b.client_id, b.submission_date, a.normalized_channel AS channel, a.os,
       CASE WHEN b.n_true >= b.n_false AND b.n_true >= b.n_null AND b.n_true > 0 THEN true
            WHEN b.n_false >= b.n_null AND b.n_false > 0 THEN false END AS is_default_browser,
       b.session_hours,
       a.default_search_engine AS search_default,
       coalesce(m.search_counts, MAP {}) AS search_counts
FROM base b
JOIN attrs a ON a.client_id = b.client_id AND a.submission_date = b.submission_date
LEFT JOIN maps m ON m.client_id = b.client_id AND m.submission_date = b.submission_date
) AS usage_side
