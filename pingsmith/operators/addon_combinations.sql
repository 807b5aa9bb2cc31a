WITH RECURSIVE running AS (
  SELECT DISTINCT clientId AS client_id, list_sort(map_keys(environment.addons.activeAddons)) AS listed
  FROM pings
  WHERE appName = 'Firefox' AND clientId <> '' AND environment.addons.activeAddons IS NOT NULL
),
gone AS (
  SELECT DISTINCT clientId AS client_id FROM pings
  WHERE docType = 'testpilottest' AND appName = 'Firefox'
    AND payload.test = 'testpilot@partner.example' AND payload.payload.event = 'addonUninstalled'
),
-- every subset of every ping's add-ons
subsets AS (
  SELECT client_id, listed, []::VARCHAR[] AS addons, 0 AS n FROM running
  UNION ALL
  SELECT client_id, listed, CASE WHEN taken THEN list_append(addons, listed[n + 1]) ELSE addons END, n + 1
  FROM subsets CROSS JOIN (VALUES (true), (false)) t(taken)
  WHERE n < len(listed)
)
SELECT addons, count(DISTINCT client_id) AS clients,
  count(DISTINCT client_id) / (SELECT count(DISTINCT client_id) FROM running) AS share,
  count(DISTINCT client_id) FILTER (client_id IN (SELECT client_id FROM gone)) AS uninstalled
FROM subsets
WHERE n = len(listed) AND len(addons) > 1
GROUP BY addons
HAVING count(DISTINCT client_id) / (SELECT count(DISTINCT client_id) FROM running) >= 0.02
