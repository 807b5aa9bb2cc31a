SELECT submission_date_s3 AS partition_day, count(*)::BIGINT AS rows,
       count_if(submission_date IS NULL)::BIGINT AS null_date,
       count_if(submission_date IS NOT NULL AND CASE WHEN regexp_full_match(submission_date, '[0-9]{8}') THEN CAST(try_strptime(submission_date, '%Y%m%d') AS DATE) END IS NULL)::BIGINT AS malformed_date,
       count_if(CASE WHEN regexp_full_match(submission_date, '[0-9]{8}') THEN CAST(try_strptime(submission_date, '%Y%m%d') AS DATE) END IS NOT NULL AND submission_date <> submission_date_s3)::BIGINT AS other_day,
       count_if(client_id IS NULL)::BIGINT AS null_client,
       (count(*) - count(DISTINCT document_id))::BIGINT AS duplicate_rows
FROM main_summary GROUP BY submission_date_s3
