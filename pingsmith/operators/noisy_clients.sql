WITH totals AS (SELECT submissionDate, count(*) AS day_pings FROM pings GROUP BY submissionDate),
per AS (
  SELECT submissionDate, clientId, count(*) AS pings, count(DISTINCT documentId) AS documents,
         count(DISTINCT docType) AS doc_types
  FROM pings WHERE clientId IS NOT NULL AND clientId <> '' GROUP BY submissionDate, clientId
)
SELECT p.submissionDate AS submission_date, p.clientId AS client_id, p.pings::BIGINT AS pings,
       p.documents::BIGINT AS documents, p.doc_types::BIGINT AS doc_types, p.pings / t.day_pings AS share
FROM per p JOIN totals t USING (submissionDate)
WHERE p.pings > 10 AND p.pings > 0.05 * t.day_pings
