-- uses: published_table_sizes
SELECT *, least(row_count, 20)::INTEGER AS preview_rows
FROM published_table_sizes
WHERE table_name != 'runoff_choices'
