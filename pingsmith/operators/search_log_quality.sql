SELECT 'final_result_list_backend_result_count' AS source_column, count(*)::BIGINT AS rows, count_if(final_result_list_backend_result_count IS NULL)::BIGINT AS nulls,
       count_if(trim(final_result_list_backend_result_count) = '')::BIGINT AS empties, count_if((CASE WHEN regexp_full_match(trim(final_result_list_backend_result_count), '[+-]?[0-9]+') THEN try_cast(trim(final_result_list_backend_result_count) AS BIGINT) END) IS NOT NULL)::BIGINT AS parsed,
       (count(*) - count_if(final_result_list_backend_result_count IS NULL) - count_if(trim(final_result_list_backend_result_count) = '') - count_if((CASE WHEN regexp_full_match(trim(final_result_list_backend_result_count), '[+-]?[0-9]+') THEN try_cast(trim(final_result_list_backend_result_count) AS BIGINT) END) IS NOT NULL))::BIGINT AS rejected
FROM search_log
UNION ALL
SELECT 'selection_query_length' AS source_column, count(*)::BIGINT AS rows, count_if(selection_query_length IS NULL)::BIGINT AS nulls,
       count_if(trim(selection_query_length) = '')::BIGINT AS empties, count_if((CASE WHEN regexp_full_match(trim(selection_query_length), '[+-]?[0-9]+') THEN try_cast(trim(selection_query_length) AS BIGINT) END) IS NOT NULL)::BIGINT AS parsed,
       (count(*) - count_if(selection_query_length IS NULL) - count_if(trim(selection_query_length) = '') - count_if((CASE WHEN regexp_full_match(trim(selection_query_length), '[+-]?[0-9]+') THEN try_cast(trim(selection_query_length) AS BIGINT) END) IS NOT NULL))::BIGINT AS rejected
FROM search_log
UNION ALL
SELECT 'selection_index' AS source_column, count(*)::BIGINT AS rows, count_if(selection_index IS NULL)::BIGINT AS nulls,
       count_if(trim(selection_index) = '')::BIGINT AS empties, count_if((CASE WHEN regexp_full_match(trim(selection_index), '[+-]?[0-9]+') THEN try_cast(trim(selection_index) AS BIGINT) END) IS NOT NULL)::BIGINT AS parsed,
       (count(*) - count_if(selection_index IS NULL) - count_if(trim(selection_index) = '') - count_if((CASE WHEN regexp_full_match(trim(selection_index), '[+-]?[0-9]+') THEN try_cast(trim(selection_index) AS BIGINT) END) IS NOT NULL))::BIGINT AS rejected
FROM search_log
UNION ALL
SELECT 'total_signal_count' AS source_column, count(*)::BIGINT AS rows, count_if(total_signal_count IS NULL)::BIGINT AS nulls,
       count_if(trim(total_signal_count) = '')::BIGINT AS empties, count_if((CASE WHEN regexp_full_match(trim(total_signal_count), '[+-]?[0-9]+') THEN try_cast(trim(total_signal_count) AS BIGINT) END) IS NOT NULL)::BIGINT AS parsed,
       (count(*) - count_if(total_signal_count IS NULL) - count_if(trim(total_signal_count) = '') - count_if((CASE WHEN regexp_full_match(trim(total_signal_count), '[+-]?[0-9]+') THEN try_cast(trim(total_signal_count) AS BIGINT) END) IS NOT NULL))::BIGINT AS rejected
FROM search_log
UNION ALL
SELECT 'selection_time' AS source_column, count(*)::BIGINT AS rows, count_if(selection_time IS NULL)::BIGINT AS nulls,
       count_if(trim(selection_time) = '')::BIGINT AS empties, count_if((CASE WHEN regexp_full_match(trim(selection_time), '[+-]?[0-9]+') THEN try_cast(trim(selection_time) AS BIGINT) END) IS NOT NULL)::BIGINT AS parsed,
       (count(*) - count_if(selection_time IS NULL) - count_if(trim(selection_time) = '') - count_if((CASE WHEN regexp_full_match(trim(selection_time), '[+-]?[0-9]+') THEN try_cast(trim(selection_time) AS BIGINT) END) IS NOT NULL))::BIGINT AS rejected
FROM search_log
UNION ALL
SELECT 'final_result_list_show_time' AS source_column, count(*)::BIGINT AS rows, count_if(final_result_list_show_time IS NULL)::BIGINT AS nulls,
       count_if(trim(final_result_list_show_time) = '')::BIGINT AS empties, count_if((CASE WHEN regexp_full_match(trim(final_result_list_show_time), '[+-]?[0-9]+') THEN try_cast(trim(final_result_list_show_time) AS BIGINT) END) IS NOT NULL)::BIGINT AS parsed,
       (count(*) - count_if(final_result_list_show_time IS NULL) - count_if(trim(final_result_list_show_time) = '') - count_if((CASE WHEN regexp_full_match(trim(final_result_list_show_time), '[+-]?[0-9]+') THEN try_cast(trim(final_result_list_show_time) AS BIGINT) END) IS NOT NULL))::BIGINT AS rejected
FROM search_log
UNION ALL
SELECT 'final_result_list_contains_history' AS source_column, count(*)::BIGINT AS rows, count_if(final_result_list_contains_history IS NULL)::BIGINT AS nulls,
       count_if(trim(final_result_list_contains_history) = '')::BIGINT AS empties, count_if((CASE WHEN lower(trim(final_result_list_contains_history)) IN ('true', 't', 'yes', 'y', '1') THEN true WHEN lower(trim(final_result_list_contains_history)) IN ('false', 'f', 'no', 'n', '0') THEN false END) IS NOT NULL)::BIGINT AS parsed,
       (count(*) - count_if(final_result_list_contains_history IS NULL) - count_if(trim(final_result_list_contains_history) = '') - count_if((CASE WHEN lower(trim(final_result_list_contains_history)) IN ('true', 't', 'yes', 'y', '1') THEN true WHEN lower(trim(final_result_list_contains_history)) IN ('false', 'f', 'no', 'n', '0') THEN false END) IS NOT NULL))::BIGINT AS rejected
FROM search_log
UNION ALL
SELECT 'selection_element' AS source_column, count(*)::BIGINT AS rows, count_if(selection_element IS NULL)::BIGINT AS nulls,
       count_if(trim(selection_element) = '')::BIGINT AS empties, count_if((CASE WHEN lower(trim(selection_element)) IN ('true', 't', 'yes', 'y', '1') THEN true WHEN lower(trim(selection_element)) IN ('false', 'f', 'no', 'n', '0') THEN false END) IS NOT NULL)::BIGINT AS parsed,
       (count(*) - count_if(selection_element IS NULL) - count_if(trim(selection_element) = '') - count_if((CASE WHEN lower(trim(selection_element)) IN ('true', 't', 'yes', 'y', '1') THEN true WHEN lower(trim(selection_element)) IN ('false', 'f', 'no', 'n', '0') THEN false END) IS NOT NULL))::BIGINT AS rejected
FROM search_log
