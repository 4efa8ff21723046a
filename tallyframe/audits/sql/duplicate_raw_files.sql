SELECT file_name, sha256(content) AS sha256, octet_length(content) AS size_bytes,
       count(*) OVER copies AS copy_count,
       first_value(file_name) OVER (copies ORDER BY modified_at, file_name) AS original_name,
       file_name != original_name AS redundant
FROM raw_files
WHERE octet_length(content) > 0
WINDOW copies AS (PARTITION BY content)
QUALIFY copy_count > 1
