-- CRM.GUESTS converted to target types, rejected rows set aside
WITH g AS (
    SELECT row_ref,
        nullif(guest_id, '') AS guest_id,
        CASE WHEN octet_length(full_name) > 0 THEN full_name END AS full_name,
        CASE WHEN octet_length(nat_name) > 0 THEN nat_name END AS nat_name,
        CASE WHEN octet_length(email) > 0 THEN email END AS email,
        nullif(country_code, '') AS country_code,
        nullif(balance, '') AS balance,
        nullif(born, '') AS born,
        nullif(profile, '') AS profile
    FROM guest_export
), t AS (
    SELECT *,
        CASE WHEN regexp_full_match(born, '-?[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND CAST(regexp_extract(born, ':([0-9]{2})$', 1) AS INT) < 60
             THEN try(make_timestamp(
                 CAST(regexp_extract(born, '^(-?[0-9]{4})', 1) AS BIGINT),
                 CAST(regexp_extract(born, '^-?[0-9]{4}-([0-9]{2})', 1) AS BIGINT),
                 CAST(regexp_extract(born, '^-?[0-9]{4}-[0-9]{2}-([0-9]{2})', 1) AS BIGINT),
                 CAST(regexp_extract(born, ' ([0-9]{2}):', 1) AS BIGINT),
                 CAST(regexp_extract(born, ' [0-9]{2}:([0-9]{2}):', 1) AS BIGINT),
                 CAST(regexp_extract(born, ':([0-9]{2})$', 1) AS DOUBLE))) END AS born_ts
    FROM g
), c AS (
    SELECT *,
        CASE
            WHEN guest_id IS NOT NULL AND NOT coalesce(regexp_full_match(trim(guest_id), '[+-]?[0-9]+')
                 AND abs(TRY_CAST(trim(guest_id) AS DECIMAL(38,0))) < 1000000000000, false) THEN 'GUEST_ID'
            WHEN full_name IS NOT NULL AND NOT coalesce((regexp_full_match(hex(full_name), '(?:[0-7][0-9A-F]|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[123][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])*') AND NOT coalesce(regexp_matches(hex(full_name), '^(?:..)*?00'), false) AND (octet_length(full_name) - len(list_filter(regexp_extract_all(hex(full_name), '..'), lambda b: b[1] IN ('8', '9', 'A', 'B')))) <= 60), false) THEN 'FULL_NAME'
            WHEN nat_name IS NOT NULL AND NOT coalesce(regexp_full_match(hex(nat_name), '(?:[0-9A-CE-F][0-9A-F]{3}|D[0-7][0-9A-F]{2}|D[89AB][0-9A-F]{2}D[C-F][0-9A-F]{2})*') AND NOT coalesce(regexp_matches(hex(nat_name), '^(?:....)*?0000'), false)
                 AND octet_length(nat_name) // 2 <= 60, false) THEN 'NAT_NAME'
            WHEN email IS NOT NULL AND NOT coalesce((regexp_full_match(hex(email), '(?:[0-7][0-9A-F]|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[123][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])*') AND NOT coalesce(regexp_matches(hex(email), '^(?:..)*?00'), false) AND (octet_length(email) - len(list_filter(regexp_extract_all(hex(email), '..'), lambda b: b[1] IN ('8', '9', 'A', 'B')))) <= 120), false) THEN 'EMAIL'
            WHEN country_code IS NOT NULL AND NOT coalesce((regexp_full_match(hex(CAST(country_code AS BLOB)), '(?:[0-7][0-9A-F]|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[123][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])*') AND NOT coalesce(regexp_matches(hex(CAST(country_code AS BLOB)), '^(?:..)*?00'), false) AND (octet_length(CAST(country_code AS BLOB)) - len(list_filter(regexp_extract_all(hex(CAST(country_code AS BLOB)), '..'), lambda b: b[1] IN ('8', '9', 'A', 'B')))) <= 2), false) THEN 'COUNTRY_CODE'
            WHEN balance IS NOT NULL AND NOT coalesce(regexp_full_match(trim(balance), '[+-]?[0-9]+([.][0-9]{0,2})?')
                 AND abs(TRY_CAST(trim(balance) AS DECIMAL(38,2))) < 10000000000, false) THEN 'BALANCE'
            WHEN born IS NOT NULL AND born_ts IS NULL THEN 'BORN'
            WHEN profile IS NOT NULL AND strlen(profile) > 32767 THEN 'PROFILE'
        END AS reject_reason
    FROM t
)
SELECT row_ref,
    CASE WHEN reject_reason IS NULL THEN CAST(TRY_CAST(trim(guest_id) AS DECIMAL(38,0)) AS BIGINT) END AS guest_id,
    CASE WHEN reject_reason IS NULL THEN decode(full_name) END AS full_name,
    CASE WHEN reject_reason IS NULL AND nat_name IS NOT NULL THEN array_to_string(list_transform(
        regexp_extract_all(hex(nat_name), 'D[89AB]..D[C-F]..|....'),
        lambda u: chr(CASE WHEN length(u) = 8
            THEN 65536 + (CAST(('0x' || substr(u, 1, 4)) AS INT) - 55296) * 1024 + CAST(('0x' || substr(u, 5, 4)) AS INT) - 56320
            ELSE CAST(('0x' || u) AS INT) END)), '') END AS nat_name,
    CASE WHEN reject_reason IS NULL THEN decode(email) END AS email,
    CASE WHEN reject_reason IS NULL THEN rpad(country_code, 2, ' ') END AS country_code,
    CASE WHEN reject_reason IS NULL THEN CAST(TRY_CAST(trim(balance) AS DECIMAL(38,2)) AS DECIMAL(12,2)) END AS balance,
    CASE WHEN reject_reason IS NULL THEN born_ts END AS born,
    CASE WHEN reject_reason IS NULL THEN profile END AS profile,
    reject_reason
FROM c
