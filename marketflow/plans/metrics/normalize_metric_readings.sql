WITH texts AS (
    SELECT DISTINCT instance, ts, reading, value, job, rule_set, reading || ': ' || value AS text
    FROM raw_readings JOIN scrape_targets USING (instance)
), winners AS (
    SELECT instance, ts, reading, value, job, text, min(rule_no) AS rule_no
    FROM texts JOIN metric_rules USING (rule_set)
    WHERE regexp_matches(text, pattern)
    GROUP BY ALL
), filled AS (
    SELECT *,
        [regexp_replace(regexp_extract(text, pattern), pattern, regexp_replace(template, '\$([1-9])', '\\\1', 'g'))
            FOR template IN [name_template] || flatten([[pair.name, pair.value] FOR pair IN label_templates])] AS parts,
        CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(value AS DOUBLE) END AS number
    FROM winners JOIN metric_rules USING (rule_no)
)
SELECT instance, ts, reading, job, rule_no, regexp_replace(lower(parts[1]), '[^a-z0-9]+', '_', 'g') AS metric, metric_type,
    coalesce(array_to_string([pair[1] || '=' || pair[2]
        FOR pair IN list_sort([parts[i:i + 1] FOR i IN range(2, len(parts), 2)])
        IF pair[1] <> '' AND pair[2] <> ''], ','), '') AS labels,
    factor * coalesce(fixed_value, number) AS value
FROM filled
WHERE coalesce(fixed_value, number) IS NOT NULL
