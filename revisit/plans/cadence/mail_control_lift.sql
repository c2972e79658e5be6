-- uses: score_unique_users, valid_day_rows
WITH mails AS (
    SELECT DISTINCT *, planned_at::DATE AS day
    FROM mail_log
    WHERE arm IN ('mailed', 'control')
        AND planned_at IS NOT NULL
        AND user_uuid NOT IN ('', '00000000-0000-0000-0000-000000000000')
), in_force AS (
    SELECT user_uuid, ds::DATE + 2 AS day, prob_decile, ceil(sends_30d * 7 / 30)::BIGINT AS sends
    FROM score_unique_users
    JOIN (SELECT user_uuid, ds, sends_30d FROM latest_scores) USING (user_uuid, ds)
), visits AS (
    SELECT DISTINCT user_uuid, try_cast(ds AS DATE) AS day, 1 AS visited
    FROM valid_day_rows
    WHERE page_views_1d > 0
), profits AS (
    SELECT user_uuid, ordered_at::DATE AS day, sum(gross_profit) AS earned
    FROM user_orders
    WHERE isfinite(gross_profit)
    GROUP BY ALL
), by_outcome AS (
    SELECT
        *,
        unnest(['visit', 'profit', 'opt_out']) AS outcome,
        unnest([coalesce(visited, 0), coalesce(earned, 0), (opted_out_at IS NOT NULL)::INT]) AS x
    FROM mails
    LEFT JOIN in_force USING (user_uuid, day)
    LEFT JOIN visits USING (user_uuid, day)
    LEFT JOIN profits USING (user_uuid, day)
), by_slice AS (
    SELECT
        outcome,
        unnest(['prob_decile', 'weekly_sends']) AS slice_kind,
        unnest([coalesce(prob_decile, -1), coalesce(sends, -1)]) AS slice_value,
        if(arm = 'mailed', x, NULL) AS mailed,
        if(arm = 'control', x, NULL) AS control
    FROM by_outcome
)
SELECT
    outcome,
    slice_kind,
    slice_value,
    count(mailed) AS n_mailed,
    count(control) AS n_control,
    avg(mailed) AS mailed_mean,
    avg(control) AS control_mean,
    mailed_mean - control_mean AS lift,
    sqrt(var_samp(mailed) / n_mailed + var_samp(control) / n_control) AS std_error
FROM by_slice
GROUP BY outcome, slice_kind, slice_value
