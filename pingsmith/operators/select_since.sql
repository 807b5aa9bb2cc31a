SELECT client_id, submission_date, normalized_channel, os, is_default_browser, subsession_length,
       default_search_engine, search_counts
FROM main_summary WHERE submission_date_s3 > '20170101'
