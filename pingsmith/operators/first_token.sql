SELECT udid, split_part(udid, '|', 1) AS partner_client_id FROM search_log
