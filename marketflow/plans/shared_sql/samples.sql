-- Each sample once. pairs holds its sorted name=value labels, and a stale value is null.
WITH label_sets AS (
    SELECT labels, coalesce(labels ->> 'topic', '') AS topic,
        list_sort([label.key || '=' || label.value
            FOR label IN map_entries(labels::JSON::MAP(VARCHAR, VARCHAR))
            IF label.key <> '' AND label.value <> '']) AS pairs
    FROM (SELECT DISTINCT labels FROM metric_samples)
)
SELECT DISTINCT metric, job, instance, coalesce(array_to_string(pairs, ','), '') AS labels, pairs, topic,
    ts, epoch_us(ts) AS micros, CASE WHEN isfinite(value) THEN value END AS value
FROM metric_samples JOIN label_sets USING (labels)
