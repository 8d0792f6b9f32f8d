-- uses: current_values
SELECT metric, job,
    coalesce(array_to_string([pair FOR pair IN pairs IF NOT starts_with(pair, 'version=')], ','), '') AS labels,
    ts, sum(value) AS value, count(*) AS series
FROM current_values
WHERE tick % 60000000 = 0
GROUP BY ALL
