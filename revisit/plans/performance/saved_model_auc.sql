-- uses: slice_areas
SELECT
    retrain_date,
    coalesce(n_rows, 0) AS n_rows,
    coalesce(n_positive, 0) AS n_positive,
    area_under_roc,
    area_under_pr
FROM saved_models
LEFT JOIN slice_areas ON slice_kind = 'model' AND slice_value = retrain_date::VARCHAR
