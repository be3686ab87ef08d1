-- this run's audit findings for CRM.GUESTS
SELECT TIMESTAMP '2026-03-20 00:00:00' AS log_time, 'crm' AS schema, 'guests' AS table_name, rowid, message
FROM (SELECT rowid, message FROM (
    SELECT row_ref AS rowid, concat(CASE WHEN coalesce(regexp_matches(hex(full_name), '^(?:..)*?00'), false) THEN 'zero byte in "FULL_NAME" ' END,
        CASE WHEN coalesce(NOT regexp_full_match(hex(full_name), '(?:[0-7][0-9A-F]|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[123][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])*'), false) THEN 'invalid byte in "FULL_NAME" ' END,
        CASE WHEN coalesce(regexp_matches(hex(nat_name), '^(?:....)*?0000'), false) THEN 'zero byte in "NAT_NAME" ' END,
        CASE WHEN coalesce(NOT regexp_full_match(hex(nat_name), '(?:[0-9A-CE-F][0-9A-F]{3}|D[0-7][0-9A-F]{2}|D[89AB][0-9A-F]{2}D[C-F][0-9A-F]{2})*'), false) THEN 'invalid byte in "NAT_NAME" ' END,
        CASE WHEN coalesce(regexp_matches(hex(email), '^(?:..)*?00'), false) THEN 'zero byte in "EMAIL" ' END,
        CASE WHEN coalesce(NOT regexp_full_match(hex(email), '(?:[0-7][0-9A-F]|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[123][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])*'), false) THEN 'invalid byte in "EMAIL" ' END,
        CASE WHEN coalesce(regexp_matches(hex(CAST(country_code AS BLOB)), '^(?:..)*?00'), false) THEN 'zero byte in "COUNTRY_CODE" ' END,
        CASE WHEN coalesce(NOT regexp_full_match(hex(CAST(country_code AS BLOB)), '(?:[0-7][0-9A-F]|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[123][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])*'), false) THEN 'invalid byte in "COUNTRY_CODE" ' END) AS message
    FROM guest_export
) WHERE message <> '')
