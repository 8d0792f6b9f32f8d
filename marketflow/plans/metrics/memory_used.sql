-- uses: current_values
SELECT job, instance,
    coalesce(array_to_string([pair FOR pair IN pairs IF NOT starts_with(pair, 'area=')], ','), '') AS labels,
    ts, sum(value) AS bytes_used
FROM current_values
WHERE metric = 'jvm_memory_bytes_used'
GROUP BY ALL
