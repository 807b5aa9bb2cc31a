SELECT submission_date_s3 AS day,
       count(is_default_browser)::BIGINT AS known_rows,
       count_if(is_default_browser)::BIGINT AS default_rows,
       CASE WHEN count(is_default_browser) > 0 THEN count_if(is_default_browser) / count(is_default_browser) END AS row_share,
       count(DISTINCT CASE WHEN is_default_browser THEN client_id END)::BIGINT AS default_clients
FROM main_summary GROUP BY submission_date_s3
