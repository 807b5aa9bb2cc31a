-- What each of five filters removes in every order of applying them, for each language.
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
flags AS (
    SELECT t.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
        map {
            'A': len(words) < 100,
            'B': 100 * len(list_distinct(words)) < 80 * len(words),
            'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
            'D': regexp_matches(text, '[#$%&*|]'),
            'E': t.doc_id > min(t.doc_id) OVER (PARTITION BY text)
        } AS fails
    FROM texts t LEFT JOIN labels l ON l.doc_id = t.doc_id
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
),
steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS f, string_split(filter_order[1:step - 1], '') AS earlier
    FROM orders, range(1, 6) r(step)
),
grouped AS (SELECT part, good, toxic, fails, count(*) AS n FROM flags GROUP BY ALL),
marked AS (
    SELECT part, filter_order, step, f, n, good, toxic,
        len(list_filter(earlier, lambda x: x != '' AND fails[x])) > 0 AS gone,
        fails[f] AS hit,
        len(list_filter(map_values(fails), lambda x: x)) = 1 AND fails[f] AS only_this
    FROM grouped, steps
),
counted AS (
    SELECT part, filter_order, step, f,
        coalesce(sum(n) FILTER (NOT gone AND NOT hit), 0) AS kept,
        coalesce(sum(n) FILTER (NOT gone AND hit), 0) AS removed,
        coalesce(sum(n) FILTER (gone AND hit), 0) AS redundant,
        coalesce(sum(n) FILTER (only_this), 0) AS unique_fails,
        coalesce(sum(n) FILTER (NOT gone AND hit AND good), 0) AS good_lost,
        coalesce(sum(n) FILTER (NOT gone AND hit AND toxic), 0) AS toxic_lost
    FROM marked GROUP BY ALL
)
SELECT part, filter_order, step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
    unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, f))::BIGINT AS shapley
FROM counted
