WITH checks AS (
  SELECT *,
    clientId IS NULL OR clientId = '' AS c_null_client,
    NOT (clientId IS NULL OR clientId = '') AND NOT regexp_full_match(clientId, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') AS c_bad_client,
    NOT coalesce(regexp_full_match(creationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') AND try_strptime(creationDate, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL, false) AS c_bad_creation,
    coalesce(regexp_full_match(creationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') AND try_strptime(creationDate, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL
      AND CAST(try_strptime(creationDate, '%Y-%m-%dT%H:%M:%S.%gZ') AS DATE) > CASE WHEN regexp_full_match(submissionDate, '[0-9]{8}') THEN CAST(try_strptime(submissionDate, '%Y%m%d') AS DATE) END, false) AS c_future_creation,
    docType IN ('testpilot', 'testpilottest') AND payload.test IS NULL AS c_missing_test,
    meta.submissionDate IS NULL OR meta.submissionDate <> submissionDate AS c_day_mismatch
  FROM pings
)
SELECT submissionDate AS submission_date, docType AS doc_type, count(*)::BIGINT AS rows,
       count_if(c_null_client)::BIGINT AS null_client, count_if(c_bad_client)::BIGINT AS bad_client,
       count_if(c_bad_creation)::BIGINT AS bad_creation, count_if(c_future_creation)::BIGINT AS future_creation,
       count_if(c_missing_test)::BIGINT AS missing_test, count_if(c_day_mismatch)::BIGINT AS day_mismatch
FROM checks GROUP BY submissionDate, docType
