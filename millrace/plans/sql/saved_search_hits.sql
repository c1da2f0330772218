-- The first page of each saved search, by ranking all of its matches.
SELECT
    search_id,
    CAST(row_number() OVER (
        PARTITION BY search_id
        ORDER BY
            CASE WHEN descending THEN sort_text END DESC NULLS LAST,
            CASE WHEN descending THEN sort_number END DESC NULLS LAST,
            sort_text NULLS LAST,
            sort_number NULLS LAST,
            doc_id
    ) AS INTEGER) AS hit_rank,
    doc_id,
    name,
    capital,
    population
FROM (
    SELECT
        *,
        sort_order = 'desc' AS descending,
        CASE sort_field WHEN 'capital.keyword' THEN capital WHEN 'name.keyword' THEN name END AS sort_text,
        CASE sort_field WHEN 'population' THEN population END AS sort_number
    FROM saved_searches
    JOIN country_index
        ON (min_population IS NULL OR population >= min_population)
        AND (max_population IS NULL OR population <= max_population)
)
QUALIFY hit_rank <= coalesce(page_size, 10)
