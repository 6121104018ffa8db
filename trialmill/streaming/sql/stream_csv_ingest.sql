SELECT file_name, count(*) AS records, count(ended - began) AS with_both_dates,
    max(ended) AS last_completion
FROM typed_records
WHERE file_id IN (SELECT min(file_id) FROM export_files GROUP BY file_name, csv_text)
GROUP BY ALL
