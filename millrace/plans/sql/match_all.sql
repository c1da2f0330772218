-- The first page of the stored countries index.
SELECT
    CAST(row_number() OVER (ORDER BY doc_id) AS INTEGER) AS hit_rank,
    'countries' AS index_name,
    doc_id,
    name,
    capital,
    population,
    source_topic,
    batch_id,
    processed_time,
    count(*) OVER () AS total_hits
FROM country_index
QUALIFY hit_rank <= 10
