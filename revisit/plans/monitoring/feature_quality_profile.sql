-- uses: valid_day_rows
WITH numbers AS (
    SELECT ds, COLUMNS(* EXCLUDE (user_uuid, ds, nine_block_segment, loaded_at))::DOUBLE
    FROM valid_day_rows
)
SELECT
    ds,
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (NOT isfinite(value)) AS n_nonfinite,
    count(*) FILTER (value = 0) AS n_zero,
    count(*) FILTER (isfinite(value) AND value < 0) AS n_negative,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ds))))
GROUP BY ds, column_name
