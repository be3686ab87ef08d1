-- watermark, lag and pending changes at every observation
WITH marks AS (
    SELECT observed_at AS now, count(st) AS open_count,
        least(coalesce(min(st), date_trunc('second', observed_at)), date_trunc('second', observed_at))
            - INTERVAL 1 SECOND AS watermark
    FROM (SELECT observed_at, CASE WHEN regexp_full_match(start_time, '\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') AND CAST(substr(start_time, 16, 2) AS INT) < 60 THEN try_strptime('20' || substr(start_time, 7, 2) || '-' || substr(start_time, 1, 2) || '-' || substr(start_time, 4, 2) || ' ' || substr(start_time, 10, 8), '%Y-%m-%d %H:%M:%S') END AS st FROM open_txns)
    GROUP BY observed_at
)
SELECT m.now, m.watermark, (epoch_us(m.now) - epoch_us(m.watermark)) // 1000000 AS lag_seconds,
    (SELECT count(*) FROM booking_log l
     WHERE l.op IN ('I', 'U', 'D') AND l.booking_id IS NOT NULL
       AND l.change_time > m.watermark AND l.change_time <= m.now) AS pending
FROM marks m
