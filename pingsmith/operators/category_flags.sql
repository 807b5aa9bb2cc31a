SELECT selection_type,
       coalesce(selection_type IN ('query', 'enter', 'click'), false) AS is_search,
       coalesce(selection_type = 'autocomplete', false) AS autocompleted,
       coalesce(selection_type = 'query', false) AS navigated_to_search_page
FROM search_log
