WITH typed AS (
  SELECT
    split_part(udid, '|', 1) AS partner_client_id,
    start_time AS date,
    coalesce(selection_type IN ('query', 'enter', 'click'), false) AS is_search,
    entry_point,
    CASE WHEN regexp_full_match(trim(final_result_list_backend_result_count), '[+-]?[0-9]+') THEN try_cast(trim(final_result_list_backend_result_count) AS BIGINT) END AS num_results_shown,
    coalesce(length(final_result_list_contains_history) > 0, false) AS were_browser_results_shown,
    CASE WHEN regexp_full_match(trim(selection_query_length), '[+-]?[0-9]+') THEN try_cast(trim(selection_query_length) AS BIGINT) END AS final_query_length,
    selection_type AS landing_type,
    selection_class AS landing_rich_type,
    coalesce(length(selection_element) > 0, false) AS landed_on_inner_link,
    CASE WHEN regexp_full_match(trim(selection_index), '[+-]?[0-9]+') THEN try_cast(trim(selection_index) AS BIGINT) END AS landing_position,
    coalesce(selection_type = 'autocomplete', false) AS autocompleted,
    coalesce(selection_type = 'query', false) AS navigated_to_search_page,
    CASE WHEN regexp_full_match(trim(total_signal_count), '[+-]?[0-9]+') THEN try_cast(trim(total_signal_count) AS BIGINT) END AS count,
    CASE WHEN regexp_full_match(trim(selection_time), '[+-]?[0-9]+') THEN try_cast(trim(selection_time) AS BIGINT) END AS selection_time,
    CASE WHEN regexp_full_match(trim(final_result_list_show_time), '[+-]?[0-9]+') THEN try_cast(trim(final_result_list_show_time) AS BIGINT) END AS final_result_list_show_time,
    selection_source
  FROM search_log
)
SELECT entry_point, count(*)::BIGINT AS rows,
       count_if(is_search)::BIGINT AS searches,
       count_if(autocompleted)::BIGINT AS autocompleted,
       avg(final_query_length)::DOUBLE AS mean_query_length,
       avg(landing_position)::DOUBLE AS mean_landing_position
FROM typed GROUP BY entry_point
