WITH l AS (
  SELECT submissionDate,
         date_diff('day',
           CASE WHEN regexp_matches(creationDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(creationDate, 1, 10), '%Y-%m-%d') AS DATE) END,
           CASE WHEN regexp_full_match(submissionDate, '[0-9]{8}') THEN CAST(try_strptime(submissionDate, '%Y%m%d') AS DATE) END) AS lag
  FROM pings
),
b AS (
  SELECT submissionDate, CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'future' WHEN lag = 0 THEN 'same_day'
                              WHEN lag = 1 THEN '1_day' WHEN lag <= 7 THEN '2_to_7_days' ELSE '8_plus_days' END AS bucket
  FROM l
)
SELECT submissionDate AS submission_date, bucket, count(*)::BIGINT AS pings,
       count(*) / sum(count(*)) OVER (PARTITION BY submissionDate) AS share
FROM b GROUP BY submissionDate, bucket
