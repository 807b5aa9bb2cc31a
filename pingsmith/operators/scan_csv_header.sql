SELECT udid, start_time, selection_type, entry_point, final_result_list_backend_result_count, final_result_list_contains_history, selection_query_length, selection_class, selection_element, selection_index, total_signal_count, selection_time, final_result_list_show_time, selection_source, day FROM search_log
