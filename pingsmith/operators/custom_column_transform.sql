SELECT split_part(udid, '|', 1) AS partner_client_id,
       lower(trim(entry_point)) AS entry_point,
       selection_type,
       CASE WHEN regexp_full_match(trim(selection_query_length), '[+-]?[0-9]+') THEN try_cast(trim(selection_query_length) AS BIGINT) END AS query_length,
       CAST(NULL AS VARCHAR) AS missing_column
FROM search_log WHERE selection_type IS NOT NULL
