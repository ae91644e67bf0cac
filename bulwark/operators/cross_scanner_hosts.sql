-- Host names seen by the endpoint sensor, the network scanner or both, per tenant and day.
WITH sensor AS (
    SELECT tenancy, CAST(upload_timestamp AS DATE) AS upload_date, lower(trim(hostname)) AS name
    FROM cs_hosts
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
),
pages AS (
    SELECT DISTINCT ON (page_id) * FROM landed_pages
    WHERE source = 'tenable_assets' AND json_valid(body) AND json_type(body) = 'ARRAY'
),
records AS (
    SELECT p.tenancy, p.upload_timestamp, e.value AS rec
    FROM pages p, json_each(p.body::JSON) AS e WHERE json_type(e.value) = 'OBJECT'
),
latest AS (SELECT * FROM records QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))),
scanner AS (
    SELECT l.tenancy, CAST(l.upload_timestamp AS DATE) AS upload_date, lower(trim(h.value ->> '$')) AS name
    FROM latest l, json_each(l.rec, '$.hostnames') AS h
),
both_sides AS (
    SELECT tenancy, upload_date, name, true AS s, false AS n FROM sensor
    UNION ALL SELECT tenancy, upload_date, name, false, true FROM scanner
)
SELECT tenancy, upload_date, name, bool_or(s) AS in_sensor, bool_or(n) AS in_scanner
FROM both_sides WHERE name IS NOT NULL AND name <> ''
GROUP BY tenancy, upload_date, name
