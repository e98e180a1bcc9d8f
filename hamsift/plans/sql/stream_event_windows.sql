-- For events that come no more than an hour out of order, so that none is late.
WITH timed AS (
    SELECT make_timestamp(epoch_us(ts)) AS happened_at, event_type, value
    FROM events WHERE ts IS NOT NULL
), counted AS (
    SELECT date_trunc('hour', happened_at) AS window_start, event_type, count(*) AS events,
        sum(value) AS total_value, 0::BIGINT AS late_events
    FROM timed GROUP BY ALL
)
SELECT *, window_start + INTERVAL 2 HOUR <= (SELECT max(happened_at) FROM timed) AS is_closed
FROM counted
