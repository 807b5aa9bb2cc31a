SELECT submission_date_s3 AS day, count(*)::BIGINT AS rows,
       count(DISTINCT client_id)::BIGINT AS clients,
       sum(coalesce(subsession_length, 0))::DOUBLE / 3600 AS hours
FROM main_summary GROUP BY submission_date_s3
