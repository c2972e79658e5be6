-- uses: clean_features
SELECT * RENAME (next_7d_page_views AS label)
FROM (
    SELECT * REPLACE ((next_7d_page_views > 0)::INTEGER AS next_7d_page_views)
    FROM clean_features
    WHERE ds BETWEEN '2024-01-25' AND '2024-02-24' AND next_7d_page_views BETWEEN 0 AND 999
)
