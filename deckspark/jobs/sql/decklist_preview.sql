-- uses: csv_records
SELECT file_name,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS INT) AS record_no,
       * EXCLUDE (file_name, line_no)
FROM csv_records
QUALIFY record_no <= 10
