SELECT CASE WHEN regexp_full_match(trim(final_result_list_backend_result_count), '[+-]?[0-9]+') THEN try_cast(trim(final_result_list_backend_result_count) AS BIGINT) END AS final_result_list_backend_result_count,
       CASE WHEN regexp_full_match(trim(selection_query_length), '[+-]?[0-9]+') THEN try_cast(trim(selection_query_length) AS BIGINT) END AS selection_query_length,
       CASE WHEN regexp_full_match(trim(selection_index), '[+-]?[0-9]+') THEN try_cast(trim(selection_index) AS BIGINT) END AS selection_index,
       CASE WHEN regexp_full_match(trim(total_signal_count), '[+-]?[0-9]+') THEN try_cast(trim(total_signal_count) AS BIGINT) END AS total_signal_count,
       CASE WHEN regexp_full_match(trim(selection_time), '[+-]?[0-9]+') THEN try_cast(trim(selection_time) AS BIGINT) END AS selection_time,
       CASE WHEN regexp_full_match(trim(final_result_list_show_time), '[+-]?[0-9]+') THEN try_cast(trim(final_result_list_show_time) AS BIGINT) END AS final_result_list_show_time
FROM search_log
