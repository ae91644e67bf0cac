-- VM01-VM08 on endpoint-sensor hosts: no open finding of the class.
WITH hosts AS (
    SELECT * FROM (SELECT DISTINCT * FROM cs_hosts)
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
),
open_findings AS (
    SELECT * FROM (SELECT DISTINCT * FROM cs_findings)
    WHERE status IN ('open', 'reopen') AND cve.id IS NOT NULL AND cve.id <> ''
),
vulns AS (
    SELECT tenancy, upload_timestamp, id, aid AS agent_id,
           COALESCE(cve.exploit_status, 0) >= 90 AS e, COALESCE(cve.remediation_level = 'O', false) AS p
    FROM open_findings
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
),
rem AS (
    SELECT tenancy, upload_timestamp, id, COALESCE(r.action, '') AS action
    FROM open_findings, UNNEST(remediation.entities) AS t(r)
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
),
rows AS (
    SELECT v.tenancy, CAST(v.upload_timestamp AS DATE) AS day, v.agent_id, v.e, v.p, r.action,
           starts_with(r.action, 'Update Apple Mac OS')
           OR starts_with(r.action, 'Install patch for Microsoft Windows') AS is_os
    FROM vulns v JOIN rem r ON r.tenancy = v.tenancy AND r.id = v.id
        AND CAST(r.upload_timestamp AS DATE) = CAST(v.upload_timestamp AS DATE)
),
classes(metric_id, want_e, want_p, want_os) AS (
    VALUES ('VM01', true, true, true), ('VM02', true, true, false),
           ('VM03', true, false, true), ('VM04', true, false, false),
           ('VM05', false, true, true), ('VM06', false, true, false),
           ('VM07', false, false, true), ('VM08', false, false, false)
),
counts AS (
    SELECT r.tenancy, r.day, r.agent_id, c.metric_id, count(*) AS n, max(r.action) AS action
    FROM rows r JOIN classes c
      ON r.e = c.want_e AND r.p = c.want_p AND r.is_os = c.want_os
    GROUP BY ALL
),
scope AS (
    SELECT h.tenancy, h.upload_timestamp, h.device_id, h.serial_number, c.metric_id
    FROM hosts h, classes c
    WHERE h.serial_number IS NOT NULL
      AND date_diff('day', CAST(h.last_seen AS DATE), CAST(h.upload_timestamp AS DATE)) < 7
)
SELECT s.tenancy, s.metric_id, s.serial_number AS resource, s.upload_timestamp,
       CAST(CASE WHEN COALESCE(n.n, 0) = 0 THEN 1 ELSE 0 END AS DOUBLE) AS compliance,
       CASE WHEN COALESCE(n.n, 0) = 0 THEN 'No open findings in this class'
            WHEN COALESCE(n.action, '') <> ''
            THEN n.action || ' - ' || CAST(n.n AS VARCHAR) || ' open findings in this class'
            ELSE CAST(n.n AS VARCHAR) || ' open findings in this class' END AS detail
FROM scope s LEFT JOIN counts n
  ON n.tenancy = s.tenancy AND n.agent_id = s.device_id AND n.metric_id = s.metric_id
 AND n.day = CAST(s.upload_timestamp AS DATE)
