-- name and e-mail with NUL bytes removed
SELECT row_ref, CASE WHEN full_name IS NOT NULL THEN unhex(array_to_string(list_filter(regexp_extract_all(hex(full_name), '..'), lambda b: b <> '00'), '')) END AS full_name, CASE WHEN email IS NOT NULL THEN unhex(array_to_string(list_filter(regexp_extract_all(hex(email), '..'), lambda b: b <> '00'), '')) END AS email FROM guest_export
