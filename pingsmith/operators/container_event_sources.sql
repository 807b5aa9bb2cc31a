WITH cont AS (
  SELECT
    payload.payload.uuid AS "uuid",
    payload.payload.userContextId AS "userContextId",
    payload.payload.clickedContainerTabCount AS "clickedContainerTabCount",
    payload.payload.eventSource AS "eventSource",
    payload.payload.event AS "event",
    payload.payload.hiddenContainersCount AS "hiddenContainersCount",
    payload.payload.shownContainersCount AS "shownContainersCount",
    payload.payload.totalContainersCount AS "totalContainersCount",
    payload.payload.totalContainerTabsCount AS "totalContainerTabsCount",
    payload.payload.totalNonContainerTabsCount AS "totalNonContainerTabsCount",
    payload.test AS test,
    submissionDate AS day
  FROM pings
  WHERE docType = 'testpilottest' AND appName = 'Firefox' AND payload.test = '@testpilot-containers'
)
SELECT "eventSource" AS event_source, "event" AS event, count(*)::BIGINT AS events,
       count(DISTINCT "uuid")::BIGINT AS users,
       count(*) / (SELECT count(*) FROM cont) AS share
FROM cont GROUP BY "eventSource", "event"
