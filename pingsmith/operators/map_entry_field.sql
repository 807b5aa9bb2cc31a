SELECT documentId, environment.addons.activeAddons['testpilot@partner.example'].version AS addon_version FROM pings
