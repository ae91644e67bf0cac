-- Ownership register keyed by (lower type, upper resource); keys listed more than once dropped.
WITH k AS (
    SELECT lower(resource_type) AS resource_type, upper(resource) AS resource, business_unit,
           team, location, owner,
           CASE lower(active) WHEN 'true' THEN true WHEN 'false' THEN false END AS active
    FROM asset_register
)
SELECT * FROM k
WHERE (resource_type, resource) IN (
    SELECT (resource_type, resource) FROM k GROUP BY resource_type, resource HAVING count(*) = 1)
