-- uses: scrapes
SELECT instance, ts, job, 'up' AS metric, 'instance=' || instance || ',job=' || job AS labels,
    (NOT failed)::DOUBLE AS value
FROM scrapes JOIN scrape_targets USING (instance)
