-- uses: score_backfill
WITH scores AS (
    SELECT ds, positive_probability AS p, ds BETWEEN '2024-01-25' AND '2024-02-24' AS in_baseline
    FROM score_backfill
), cut_points AS (
    SELECT list_transform(range(1, 11), lambda k: ascending[(k * n + 9) // 10]) AS cuts
    FROM (SELECT list(p ORDER BY p) AS ascending, count(*) AS n FROM scores WHERE in_baseline)
    WHERE n > 0
), counted AS (
    SELECT
        ds,
        in_baseline,
        band::INTEGER AS band,
        cuts[band + 1] AS upper_split,
        count(*) FILTER (least(9, len(list_filter(cuts, lambda cut: cut < p))) = band) AS n_rows
    FROM scores, cut_points, range(10) AS bands(band)
    GROUP BY ds, in_baseline, bands.band, upper_split
)
SELECT
    * EXCLUDE (in_baseline),
    n_rows / sum(n_rows) OVER (PARTITION BY ds) AS day_share,
    sum(n_rows) FILTER (in_baseline) OVER (PARTITION BY band)
        / sum(n_rows) FILTER (in_baseline) OVER () AS baseline_share
FROM counted
