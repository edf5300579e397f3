-- Per topic and event day: events, late arrivals and the longest delay in seconds.
WITH events AS (
  SELECT * FROM demand_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT topic, CAST(timezone('UTC', event_ts) AS DATE) AS date, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_ts) > 172800000000) AS BIGINT) AS late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS max_delay_s
FROM events GROUP BY ALL
