-- uses: rates
SELECT job, instance,
    coalesce(array_to_string([pair FOR pair IN pairs IF NOT starts_with(pair, 'gc=')], ','), '') AS labels,
    ts, sum(rate) AS gc_share
FROM rates
WHERE metric = 'jvm_gc_collection_seconds_sum' AND seconds = 300
GROUP BY ALL
