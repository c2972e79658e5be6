-- Both areas for each model as a whole, and for the live model by day and by segment.
-- uses: labelled_scores
WITH sliced(slice_kind, slice_value, margin, label) AS (
    SELECT 'model', retrain_date::VARCHAR, margin, label FROM labelled_scores
    UNION ALL
    SELECT 'ds', ds, margin, label FROM labelled_scores WHERE model_age = 1
    UNION ALL
    SELECT 'segment', nine_block_segment, margin, label FROM labelled_scores WHERE model_age = 1
), points AS (
    SELECT
        slice_kind,
        slice_value,
        margin,
        sum(sum(label)) OVER downward AS hits,
        sum(sum(1 - label)) OVER downward AS misses
    FROM sliced
    GROUP BY slice_kind, slice_value, margin
    WINDOW downward AS (PARTITION BY slice_kind, slice_value ORDER BY margin DESC)
), steps AS (
    SELECT
        *,
        hits / (hits + misses) AS precise,
        lag(hits, 1, 0) OVER downward AS hits_before,
        lag(misses, 1, 0) OVER downward AS misses_before,
        coalesce(lag(precise) OVER downward, precise) AS precise_before
    FROM points
    WINDOW downward AS (PARTITION BY slice_kind, slice_value ORDER BY margin DESC)
)
SELECT
    slice_kind,
    slice_value,
    max(hits + misses)::BIGINT AS n_rows,
    max(hits)::BIGINT AS n_positive,
    CASE WHEN n_positive BETWEEN 1 AND n_rows - 1 THEN
        sum((misses - misses_before) * (hits + hits_before) / 2) / (max(hits) * max(misses))
    END AS area_under_roc,
    CASE WHEN n_positive BETWEEN 1 AND n_rows - 1 THEN
        sum((hits - hits_before) * (precise + precise_before) / 2) / max(hits)
    END AS area_under_pr
FROM steps
GROUP BY slice_kind, slice_value
