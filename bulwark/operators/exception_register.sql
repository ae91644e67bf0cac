-- One expiry per metric and upper-cased resource.
SELECT metric_id, upper(resource) AS resource, max(expiry_date) AS expiry_date
FROM control_exceptions GROUP BY 1, 2
