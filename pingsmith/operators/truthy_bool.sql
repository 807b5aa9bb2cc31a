SELECT final_result_list_contains_history, selection_element,
       coalesce(length(final_result_list_contains_history) > 0, false) AS final_result_list_contains_history_present,
       coalesce(length(selection_element) > 0, false) AS selection_element_present
FROM search_log
