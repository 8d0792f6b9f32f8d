-- uses: rates
SELECT metric, job, instance, labels, ts, rate, resets::INTEGER AS resets FROM rates WHERE seconds = 300
