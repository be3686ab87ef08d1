-- the safe watermark at 2026-03-15 12:00:00
SELECT TIMESTAMP '2026-03-15 12:00:00' AS now, count(st) AS open_count,
    least(coalesce(min(st), TIMESTAMP '2026-03-15 12:00:00'), TIMESTAMP '2026-03-15 12:00:00')
        - INTERVAL 1 SECOND AS watermark
FROM (SELECT CASE WHEN regexp_full_match(start_time, '\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') AND CAST(substr(start_time, 16, 2) AS INT) < 60 THEN try_strptime('20' || substr(start_time, 7, 2) || '-' || substr(start_time, 1, 2) || '-' || substr(start_time, 4, 2) || ' ' || substr(start_time, 10, 8), '%Y-%m-%d %H:%M:%S') END AS st FROM open_txns WHERE observed_at = TIMESTAMP '2026-03-15 12:00:00')
