SELECT normalized_channel AS channel, os,
       count(*)::BIGINT AS rows,
       count(DISTINCT client_id)::BIGINT AS clients,
       sum(coalesce(subsession_length, 0))::DOUBLE / 3600 AS hours,
       CASE WHEN count(DISTINCT client_id) > 0
            THEN (sum(coalesce(subsession_length, 0))::DOUBLE / 3600) / count(DISTINCT client_id) END AS hours_per_client
FROM main_summary GROUP BY normalized_channel, os
