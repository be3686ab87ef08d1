-- national values not well-formed in UTF-16BE
SELECT row_ref AS rowid, 'NAT_NAME' AS column_name FROM guest_export WHERE coalesce(NOT regexp_full_match(hex(nat_name), '(?:[0-9A-CE-F][0-9A-F]{3}|D[0-7][0-9A-F]{2}|D[89AB][0-9A-F]{2}D[C-F][0-9A-F]{2})*'), false)
