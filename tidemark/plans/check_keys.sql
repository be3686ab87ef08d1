-- repeated and NULL primary-key values of CRM.GUESTS, as converted numbers
WITH k AS (
    SELECT CASE WHEN guest_id IS NULL OR guest_id = '' THEN NULL ELSE CAST(TRY_CAST(trim(guest_id) AS DECIMAL(38,0)) AS BIGINT) END AS g
    FROM guest_export
    WHERE guest_id IS NULL OR guest_id = '' OR (regexp_full_match(trim(guest_id), '[+-]?[0-9]+') AND abs(TRY_CAST(trim(guest_id) AS DECIMAL(38,0))) < 1000000000000)
)
SELECT 'duplicate' AS kind, g AS guest_id, count(*) AS rows FROM k WHERE g IS NOT NULL GROUP BY g HAVING count(*) > 1
UNION ALL
SELECT 'null', NULL, count(*) FROM k WHERE g IS NULL HAVING count(*) > 0
