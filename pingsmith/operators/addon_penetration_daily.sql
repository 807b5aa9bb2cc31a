SELECT submissionDate AS day, count(DISTINCT clientId)::BIGINT AS clients,
       count(DISTINCT CASE WHEN coalesce(map_contains(environment.addons.activeAddons, 'testpilot@partner.example'), false) THEN clientId END)::BIGINT AS with_addon,
       count(DISTINCT CASE WHEN coalesce(map_contains(environment.addons.activeAddons, 'testpilot@partner.example'), false) THEN clientId END)
         / count(DISTINCT clientId) AS share
FROM pings WHERE appName = 'Firefox' AND clientId IS NOT NULL AND clientId <> ''
GROUP BY submissionDate
