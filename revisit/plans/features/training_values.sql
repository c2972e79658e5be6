-- One row per training row and input.
-- uses: input_rows
SELECT generate_subscripts(inputs, 1) AS position, unnest(inputs) AS value
FROM input_rows
WHERE ds BETWEEN '2024-01-25' AND '2024-02-24' AND next_7d_page_views BETWEEN 0 AND 999
