SELECT docType AS doc_type, submissionDate AS submission_date, appName AS app_name,
       count(*)::BIGINT AS rows, count(DISTINCT documentId)::BIGINT AS documents, count(DISTINCT clientId)::BIGINT AS clients
FROM pings GROUP BY docType, submissionDate, appName
