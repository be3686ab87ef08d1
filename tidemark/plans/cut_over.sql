-- cut-over rounds at successive observations until a window brings no change
WITH marks AS (
    SELECT observed_at AS now, count(st) AS open_count,
        least(coalesce(min(st), date_trunc('second', observed_at)), date_trunc('second', observed_at))
            - INTERVAL 1 SECOND AS watermark
    FROM (SELECT observed_at, CASE WHEN regexp_full_match(start_time, '\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') AND CAST(substr(start_time, 16, 2) AS INT) < 60 THEN try_strptime('20' || substr(start_time, 7, 2) || '-' || substr(start_time, 1, 2) || '-' || substr(start_time, 4, 2) || ' ' || substr(start_time, 10, 8), '%Y-%m-%d %H:%M:%S') END AS st FROM open_txns)
    GROUP BY observed_at
),
ends AS (
    SELECT row_number() OVER (ORDER BY now) AS round,
        greatest(max(watermark) OVER (ORDER BY now ROWS UNBOUNDED PRECEDING), TIMESTAMP '2000-01-01 00:00:00') AS we
    FROM marks
), rounds AS (
    SELECT round, coalesce(lag(we) OVER (ORDER BY round), TIMESTAMP '2000-01-01 00:00:00') AS ws, we FROM ends
), changes AS (
    SELECT DISTINCT * FROM booking_log WHERE op IN ('I', 'U', 'D') AND booking_id IS NOT NULL
), counted AS (
    SELECT r.round, r.ws, r.we, count(c.change_time) AS n
    FROM rounds r LEFT JOIN changes c ON c.change_time > r.ws AND c.change_time <= r.we
    GROUP BY r.round, r.ws, r.we
), stop AS (
    SELECT coalesce(min(round) FILTER (WHERE n = 0), max(round)) AS s FROM counted
)
SELECT CAST(round AS INT) AS round, ws AS window_start, we AS window_end, n AS changes
FROM counted, stop WHERE round <= s
