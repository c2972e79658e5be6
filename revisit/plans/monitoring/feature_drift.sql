-- uses: training_values, daily_values, input_names
WITH sorted AS (
    SELECT position, list(value ORDER BY value) AS ascending, count(*) AS n
    FROM training_values
    GROUP BY position
), cut_points AS (
    SELECT position, list_transform(range(1, 10), lambda k: ascending[(k * n + 9) // 10]) AS cuts
    FROM sorted
), counted AS (
    SELECT ds, position, len(list_filter(cuts, lambda cut: cut < value)) AS bin, count(*) AS n
    FROM (FROM daily_values UNION ALL SELECT 'training', * FROM training_values)
    JOIN cut_points USING (position)
    GROUP BY ALL
), shares AS (
    SELECT
        ds,
        position,
        bins.bin,
        sum(n)::BIGINT AS n_rows,
        greatest(sum(n) FILTER (counted.bin = bins.bin) / sum(n), 1e-4) AS share
    FROM counted, range(10) AS bins(bin)
    GROUP BY ds, position, bins.bin
)
SELECT day.ds, feats, day.n_rows, sum((day.share - base.share) * ln(day.share / base.share)) AS psi
FROM shares AS day
JOIN shares AS base USING (position, bin)
JOIN input_names USING (position)
WHERE day.ds != 'training' AND base.ds = 'training'
GROUP BY ALL
