SELECT documentId, map_contains(environment.addons.activeAddons, 'testpilot@partner.example') AS has_addon FROM pings
