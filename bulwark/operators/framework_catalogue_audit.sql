-- Per control, resolved requirement ids in list order and the unknown ones.
WITH ids AS (SELECT list(id) AS ids FROM framework_controls)
SELECT metric_id,
       COALESCE(list_filter(string_split(framework, ';'), lambda x: x <> '' AND list_contains(ids, x)),
                CAST([] AS VARCHAR[])) AS resolved,
       COALESCE(list_filter(string_split(framework, ';'), lambda x: x <> '' AND NOT list_contains(ids, x)),
                CAST([] AS VARCHAR[])) AS unresolved
FROM metric_library, ids
