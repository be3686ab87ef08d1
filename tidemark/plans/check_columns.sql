-- NOT NULL, length and long-value violations of CRM.GUESTS
SELECT row_ref AS rowid, 'GUEST_ID' AS column_name, 'not null' AS rule, CAST(NULL AS BIGINT) AS actual
FROM guest_export WHERE guest_id IS NULL OR guest_id = ''
UNION ALL
SELECT row_ref, 'FULL_NAME', 'length', (octet_length(full_name) - len(list_filter(regexp_extract_all(hex(full_name), '..'), lambda b: b[1] IN ('8', '9', 'A', 'B')))) FROM guest_export
WHERE regexp_full_match(hex(full_name), '(?:[0-7][0-9A-F]|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[123][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])*') AND (octet_length(full_name) - len(list_filter(regexp_extract_all(hex(full_name), '..'), lambda b: b[1] IN ('8', '9', 'A', 'B')))) > 60
UNION ALL
SELECT row_ref, 'NAT_NAME', 'length', octet_length(nat_name) // 2 FROM guest_export
WHERE regexp_full_match(hex(nat_name), '(?:[0-9A-CE-F][0-9A-F]{3}|D[0-7][0-9A-F]{2}|D[89AB][0-9A-F]{2}D[C-F][0-9A-F]{2})*') AND octet_length(nat_name) // 2 > 60
UNION ALL
SELECT row_ref, 'EMAIL', 'length', (octet_length(email) - len(list_filter(regexp_extract_all(hex(email), '..'), lambda b: b[1] IN ('8', '9', 'A', 'B')))) FROM guest_export
WHERE regexp_full_match(hex(email), '(?:[0-7][0-9A-F]|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[123][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])*') AND (octet_length(email) - len(list_filter(regexp_extract_all(hex(email), '..'), lambda b: b[1] IN ('8', '9', 'A', 'B')))) > 120
UNION ALL
SELECT row_ref, 'COUNTRY_CODE', 'length', (octet_length(CAST(country_code AS BLOB)) - len(list_filter(regexp_extract_all(hex(CAST(country_code AS BLOB)), '..'), lambda b: b[1] IN ('8', '9', 'A', 'B')))) FROM guest_export
WHERE regexp_full_match(hex(CAST(country_code AS BLOB)), '(?:[0-7][0-9A-F]|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[123][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])*') AND (octet_length(CAST(country_code AS BLOB)) - len(list_filter(regexp_extract_all(hex(CAST(country_code AS BLOB)), '..'), lambda b: b[1] IN ('8', '9', 'A', 'B')))) > 2
UNION ALL
SELECT row_ref, 'PROFILE', 'max_long', strlen(profile) FROM guest_export WHERE strlen(profile) > 32767
