SELECT submission_date, submission_date_s3,
       CASE WHEN regexp_full_match(submission_date, '[0-9]{8}') THEN CAST(try_strptime(submission_date, '%Y%m%d') AS DATE) END AS reported_date,
       strftime(CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}') THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END - 1, '%Y%m%d') AS previous_day,
       CAST(date_diff('day', CASE WHEN regexp_full_match(submission_date, '[0-9]{8}') THEN CAST(try_strptime(submission_date, '%Y%m%d') AS DATE) END, CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}') THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END) AS INTEGER) AS days_late
FROM main_summary
