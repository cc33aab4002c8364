-- Archive objects whose body is not a JSON object.
SELECT object_key,
       CAST(strptime(regexp_extract(object_key, '^[^/]+/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS folder_date,
       size_bytes, timezone('UTC', last_modified) AS last_modified
FROM archive_objects
WHERE NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
