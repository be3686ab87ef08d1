-- CRM.GUESTS under its target column names
SELECT guest_id, full_name, nat_name, email, country_code, balance, born, profile AS profile_text FROM guest_export
