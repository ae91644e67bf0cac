-- Registered systems not reported by the endpoint sensor on its latest day.
WITH k AS (
    SELECT lower(resource_type) AS resource_type, upper(resource) AS resource, business_unit,
           team, owner
    FROM asset_register
),
systems AS (
    SELECT * FROM k
    WHERE resource_type = 'system' AND (resource_type, resource) IN (
        SELECT (resource_type, resource) FROM k GROUP BY resource_type, resource HAVING count(*) = 1)
),
latest AS (SELECT max(CAST(upload_timestamp AS DATE)) AS d FROM cs_hosts),
reported AS (
    SELECT DISTINCT upper(serial_number) AS resource FROM cs_hosts, latest
    WHERE CAST(upload_timestamp AS DATE) = latest.d AND serial_number IS NOT NULL
),
seen AS (
    SELECT upper(serial_number) AS resource, max(last_seen) AS last_seen
    FROM cs_hosts WHERE serial_number IS NOT NULL GROUP BY 1
)
SELECT s.resource, s.business_unit, s.team, s.owner, seen.last_seen
FROM systems s LEFT JOIN seen ON seen.resource = s.resource
WHERE s.resource NOT IN (SELECT resource FROM reported)
