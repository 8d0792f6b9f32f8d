-- The raised alerts with their summaries filled in.
SELECT *,
    coalesce(array_to_string([
        CASE WHEN starts_with(piece, '{{')
            THEN coalesce([label.value FOR label IN labels IF label.name = regexp_extract(piece, '\.(\w+)', 1)][1], '')
            ELSE piece
        END
        FOR piece IN regexp_extract_all(summary_template, '(?s)\{\{ *\$labels\.\w+ *\}\}|.')
    ], ''), '') AS summary
FROM raised_alerts
