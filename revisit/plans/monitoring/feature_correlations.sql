-- uses: input_rows, input_names
WITH names AS (
    FROM input_names UNION ALL SELECT 'label', 42
), training AS (
    SELECT list_append(inputs, (next_7d_page_views > 0)::DOUBLE) AS x
    FROM input_rows
    WHERE ds BETWEEN '2024-01-25' AND '2024-02-24' AND next_7d_page_views BETWEEN 0 AND 999
)
SELECT
    a.feats AS column_a,
    b.feats AS column_b,
    count(x) AS n_rows,
    CASE
        WHEN min(x[a.position]) < max(x[a.position]) AND min(x[b.position]) < max(x[b.position])
        THEN corr(x[a.position], x[b.position])
    END AS correlation
FROM names AS a
JOIN names AS b ON a.position < b.position
LEFT JOIN training ON true
GROUP BY a.feats, b.feats
