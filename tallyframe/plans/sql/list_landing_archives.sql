SELECT object_key, modified_at, octet_length(content) AS size_bytes
FROM landing_objects
WHERE regexp_full_match(object_key, 'landing/[^/]*\.zip')
