-- The catalogue with numeric thresholds, stamped with the run date.
SELECT metric_id, title, description, try_cast(slo_limit AS DOUBLE) AS slo_limit,
       try_cast(slo_target AS DOUBLE) AS slo_target, try_cast(weight AS DOUBLE) AS weight,
       in_production, in_executive, in_management, resource_type, framework,
       DATE '2024-05-17' AS upload_date
FROM metric_library
