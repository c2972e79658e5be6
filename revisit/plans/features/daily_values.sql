-- One row per input of each row with a valid day.
-- uses: input_rows
SELECT ds, generate_subscripts(inputs, 1) AS position, unnest(inputs) AS value
FROM input_rows
WHERE valid_day
