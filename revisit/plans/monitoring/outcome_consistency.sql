-- uses: prepared_rows
WITH user_days AS (
    SELECT user_uuid, ds, max(next_7d_page_views) AS outcome, max(page_views_1d) AS page_views
    FROM prepared_rows
    WHERE valid_day AND has_user
    GROUP BY user_uuid, ds
), recounted AS (
    SELECT own.ds, own.outcome, count(later.ds) = 7 AS checkable, sum(later.page_views) AS recount
    FROM user_days AS own
    LEFT JOIN user_days AS later
        ON later.user_uuid = own.user_uuid AND later.ds::DATE - own.ds::DATE BETWEEN 1 AND 7
    GROUP BY own.user_uuid, own.ds, own.outcome
)
SELECT
    ds,
    count(*) AS n_users,
    count(*) FILTER (checkable) AS n_checkable,
    count(*) FILTER (checkable AND outcome != recount) AS n_count_differs,
    count(*) FILTER (checkable AND (outcome > 0) != (recount > 0)) AS n_label_differs
FROM recounted
GROUP BY ds
