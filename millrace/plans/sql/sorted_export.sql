-- The stored countries index by capital, in pages of ten.
SELECT hit_rank, (hit_rank - 1) // 10 + 1 AS page_no, doc_id, name, capital, population
FROM (SELECT *, row_number() OVER (ORDER BY capital NULLS LAST, doc_id) AS hit_rank FROM country_index)
