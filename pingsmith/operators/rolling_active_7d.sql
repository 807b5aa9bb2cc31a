WITH days AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}') THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END AS d FROM main_summary WHERE CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}') THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END IS NOT NULL
),
active AS (
  SELECT DISTINCT client_id, CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}') THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END AS d FROM main_summary
  WHERE client_id IS NOT NULL AND CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}') THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END IS NOT NULL
)
SELECT strftime(days.d, '%Y%m%d') AS day,
       count(DISTINCT CASE WHEN a.d = days.d THEN a.client_id END)::BIGINT AS clients_1d,
       count(DISTINCT a.client_id)::BIGINT AS clients_7d,
       CASE WHEN count(DISTINCT a.client_id) > 0
            THEN count(DISTINCT CASE WHEN a.d = days.d THEN a.client_id END) / count(DISTINCT a.client_id) END AS stickiness
FROM days LEFT JOIN active a ON a.d BETWEEN days.d - 6 AND days.d
GROUP BY days.d
