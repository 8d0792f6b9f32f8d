-- Steps through each instance's scrapes one by one.
-- uses: scrapes
WITH RECURSIVE walk(instance, scrape_no, ts, from_state, to_state, active_since, healthy_since) AS (
    SELECT DISTINCT instance, 0::BIGINT, NULL::TIMESTAMPTZ, 'inactive', 'inactive', NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ
    FROM scrapes
    UNION ALL
    SELECT now.instance, now.scrape_no, now.ts, to_state,
        CASE
            WHEN to_state = 'inactive' AND failed THEN 'pending'
            WHEN to_state = 'pending' AND NOT failed THEN 'inactive'
            WHEN to_state = 'pending' AND now.ts >= active_since + INTERVAL 60 SECOND THEN 'firing'
            WHEN to_state = 'firing' AND NOT failed AND now.ts >= healthy_since + INTERVAL 60 SECOND THEN 'inactive'
            ELSE to_state
        END,
        CASE WHEN to_state = 'inactive' THEN now.ts ELSE active_since END,
        CASE WHEN NOT failed THEN coalesce(healthy_since, now.ts) END
    FROM walk JOIN scrapes AS now ON now.instance = walk.instance AND now.scrape_no = walk.scrape_no + 1
)
SELECT instance, ts, from_state, to_state, active_since FROM walk WHERE from_state <> to_state
