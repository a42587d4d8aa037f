-- Events per tenant and days of delay.
-- uses: staged_events
SELECT tenant, (load_date - start_time_ts::DATE)::INTEGER AS lag_days, count(*) AS events,
       sum(count(*)) OVER (PARTITION BY tenant ORDER BY lag_days)
           / sum(count(*)) OVER (PARTITION BY tenant) AS cumulative_share
FROM staged_events
WHERE start_time_ts IS NOT NULL
GROUP BY tenant, lag_days
