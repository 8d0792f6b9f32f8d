-- uses: rates
SELECT metric, job, instance, labels, ts, rate FROM rates WHERE seconds = 60 AND tick % 60000000 = 0
