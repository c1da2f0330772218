-- The number of matches of each saved search, one search at a time.
SELECT
    search_id,
    (
        SELECT count(*)
        FROM country_index
        WHERE (min_population IS NULL OR population >= min_population)
            AND (max_population IS NULL OR population <= max_population)
    ) AS total_hits
FROM saved_searches
