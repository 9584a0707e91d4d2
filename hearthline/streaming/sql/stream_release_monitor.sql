SELECT date_trunc('hour', published_at) AS hour_start, count(*) AS updates,
       count(*) FILTER (home_value IS NULL) AS withdrawals,
       count(*) FILTER (received_at > published_at + INTERVAL 24 HOUR) AS late_updates,
       floor(max(epoch_us(received_at) - epoch_us(published_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM updates
GROUP BY hour_start
