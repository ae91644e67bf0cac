-- One row per listed requirement id of each control.
WITH pieces AS (
    SELECT metric_id, unnest(string_split(framework, ';')) AS framework_id
    FROM metric_library WHERE framework IS NOT NULL
)
SELECT p.metric_id, p.framework_id, c._framework_ref AS reference, c.framework, c.domain,
       c.sub_domain, c.control, DATE '2024-05-17' AS upload_date
FROM pieces p LEFT JOIN framework_controls c ON c.id = p.framework_id
WHERE p.framework_id <> ''
