-- IM01 on directory accounts: new, or signed in within 90 days.
WITH users_all AS (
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

),
signins_all AS (
WITH pages AS (
    SELECT DISTINCT ON (page_id) * FROM landed_pages
    WHERE source = 'entra_signins' AND json_valid(body)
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
    SELECT  tenancy, upload_timestamp, e.value AS rec
    FROM arrays, json_each(arrays.items) AS e
    WHERE arrays.items IS NOT NULL AND json_type(e.value) = 'OBJECT'
)
SELECT * FROM (
    SELECT tenancy, upload_timestamp, rec->>'$.userPrincipalName' AS user_principal_name,
           CAST(date_trunc('second', try_cast(NULLIF(rec->>'$.createdDateTime', '') AS TIMESTAMPTZ)) AS TIMESTAMP) AS created_date_time
    FROM records
)
WHERE created_date_time IS NOT NULL AND created_date_time >= upload_timestamp - INTERVAL 180 DAY

),
users AS (
    SELECT * FROM users_all
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
),
signins AS (
    SELECT * FROM signins_all
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
),
last AS (
    SELECT tenancy, CAST(upload_timestamp AS DATE) AS day, user_principal_name,
           max(created_date_time) AS last_login_date_time
    FROM signins GROUP BY ALL
),
joined AS (
    SELECT u.tenancy, u.upload_timestamp, u.id, u.user_principal_name, u.account_enabled,
           u.created_date_time, u.last_password_change_date_time, l.last_login_date_time
    FROM users u LEFT JOIN last l
      ON l.tenancy = u.tenancy AND l.day = CAST(u.upload_timestamp AS DATE)
     AND l.user_principal_name = u.user_principal_name
)
SELECT tenancy, 'IM01' AS metric_id, user_principal_name AS resource, upload_timestamp,
       CAST(CASE WHEN date_diff('day', CAST(created_date_time AS DATE), CAST(upload_timestamp AS DATE)) < 90 THEN 1
                 WHEN date_diff('day', CAST(last_login_date_time AS DATE), CAST(upload_timestamp AS DATE)) < 90 THEN 1 ELSE 0 END AS DOUBLE) AS compliance,
       CASE WHEN date_diff('day', CAST(created_date_time AS DATE), CAST(upload_timestamp AS DATE)) < 90
            THEN 'New account, created ' || strftime(created_date_time, '%Y-%m-%d')
            ELSE 'Last sign-in ' || strftime(last_login_date_time, '%Y-%m-%d') END AS detail
FROM joined
WHERE account_enabled AND user_principal_name IS NOT NULL
