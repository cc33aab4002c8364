-- Objects and bytes per archive folder date and hour, over all nodes.
SELECT CAST(make_date(CAST(regexp_extract(object_key, '^[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/', 1) AS INTEGER),
                      CAST(regexp_extract(object_key, '^[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/', 2) AS INTEGER),
                      CAST(regexp_extract(object_key, '^[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/', 3) AS INTEGER)) AS DATE) AS folder_date,
       CAST(regexp_extract(object_key, '^[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/', 4) AS INTEGER) AS folder_hour,
       count(*) AS objects, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM archive_objects GROUP BY 1, 2
