WITH rows AS (
  SELECT row_number() OVER () AS rid, * FROM main_summary
),
entries AS (
  SELECT rid, submission_date_s3 AS day, client_id,
         unnest(search_counts) AS e, generate_subscripts(search_counts, 1) AS pos
  FROM rows
  WHERE len(search_counts) > 0
),
last_entries AS (
  SELECT rid, day, client_id, e.engine AS engine, e.source AS source, coalesce(e.count, 0) AS cnt
  FROM entries
  QUALIFY row_number() OVER (PARTITION BY rid, e.engine, e.source ORDER BY pos DESC) = 1
),
totals AS (
  SELECT day, engine, source, sum(cnt) AS searches FROM last_entries
  GROUP BY day, engine, source HAVING sum(cnt) > 0
),
per_engine AS (
  SELECT day, engine, sum(searches)::BIGINT AS searches FROM totals WHERE engine IS NOT NULL GROUP BY day, engine
),
ranked AS (
  SELECT day, row_number() OVER (PARTITION BY day ORDER BY searches DESC, engine COLLATE "binary" ASC)::BIGINT AS rank,
         engine, searches
  FROM per_engine
)
SELECT day, rank, engine, searches FROM ranked WHERE rank <= 3
