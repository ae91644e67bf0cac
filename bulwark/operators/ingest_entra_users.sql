-- Directory users from landed pages.
WITH pages AS (
    SELECT DISTINCT ON (page_id) * FROM landed_pages
    WHERE source = 'entra_users' AND json_valid(body)
),
arrays AS (
    SELECT tenancy, upload_timestamp,
           CASE WHEN json_type(body) = 'ARRAY' THEN body::JSON
                WHEN json_type(body, '$.value') = 'ARRAY' THEN json_extract(body, '$.value')
                WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data')
                WHEN json_type(body, '$.resources') = 'ARRAY' THEN json_extract(body, '$.resources')
                WHEN json_type(body, '$.devices') = 'ARRAY' THEN json_extract(body, '$.devices')
                WHEN json_type(body, '$.records') = 'ARRAY' THEN json_extract(body, '$.records')
           END AS items
    FROM pages
),
records AS (
    SELECT DISTINCT tenancy, upload_timestamp, e.value AS rec
    FROM arrays, json_each(arrays.items) AS e
    WHERE arrays.items IS NOT NULL AND json_type(e.value) = 'OBJECT'
)
SELECT tenancy, upload_timestamp, rec->>'$.id' AS id, rec->>'$.displayName' AS display_name,
       rec->>'$.givenName' AS given_name, rec->>'$.surname' AS surname,
       rec->>'$.userPrincipalName' AS user_principal_name, rec->>'$.mail' AS mail,
       rec->>'$.jobTitle' AS job_title, rec->>'$.department' AS department,
       rec->>'$.mobilePhone' AS mobile_phone,
       CASE WHEN json_type(rec, '$.businessPhones') IS NULL OR json_type(rec, '$.businessPhones') = 'NULL'
            THEN NULL ELSE CAST(json_extract(rec, '$.businessPhones') AS VARCHAR) END AS business_phones,
       rec->>'$.officeLocation' AS office_location, rec->>'$.preferredLanguage' AS preferred_language,
       COALESCE(json_type(rec, '$.accountEnabled') = 'BOOLEAN' AND rec->>'$.accountEnabled' = 'true', false)
           AS account_enabled,
       rec->>'$.userType' AS user_type,
       CAST(date_trunc('second', try_cast(NULLIF(rec->>'$.createdDateTime', '') AS TIMESTAMPTZ)) AS TIMESTAMP) AS created_date_time,
       CAST(date_trunc('second', try_cast(NULLIF(rec->>'$.lastPasswordChangeDateTime', '') AS TIMESTAMPTZ)) AS TIMESTAMP) AS last_password_change_date_time
FROM records
