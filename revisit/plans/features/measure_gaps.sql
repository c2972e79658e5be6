-- Every raw feature row with the number of nulls among its 39 measures.
SELECT
    user_uuid,
    ds,
    sends_30d,
    loaded_at,
    coalesce(length(ds) = 10 AND try_cast(ds AS DATE)::VARCHAR = ds, false) AS valid_day,
    39 - list_count([*COLUMNS(* EXCLUDE (
        user_uuid, ds, nine_block_segment, sends_30d, next_7d_page_views, next_7d_opens, loaded_at
    ))]) AS n_null
FROM user_features
