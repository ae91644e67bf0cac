-- Identity-provider accounts once per upload, blank profile text as NULL.
SELECT id, status, created, activated, status_changed, last_login, password_changed, type_id,
       NULLIF(profile_login, '') AS profile_login, NULLIF(profile_email, '') AS profile_email,
       NULLIF(profile_first_name, '') AS profile_first_name,
       NULLIF(profile_last_name, '') AS profile_last_name,
       NULLIF(profile_department, '') AS profile_department,
       NULLIF(profile_title, '') AS profile_title, tenancy, upload_timestamp
FROM (SELECT DISTINCT * FROM okta_users)
