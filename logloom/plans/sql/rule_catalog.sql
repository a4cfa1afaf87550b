SELECT topic, json_extract_string(rule, '$.id') AS rule_id,
       CASE WHEN json_extract(rule, '$.split') IS NOT NULL THEN 'split'
            WHEN json_extract(rule, '$.extract') IS NOT NULL THEN 'extract' END AS kind,
       CAST(coalesce(json_extract(rule, '$.split.fields'), json_extract(rule, '$.extract.fields')) AS VARCHAR[]) AS fields,
       coalesce(CAST(json_extract(rule, '$.required') AS VARCHAR[]), CAST([] AS VARCHAR[])) AS required,
       json_extract_string(rule, '$.split.separator') AS separator
FROM parse_rules
