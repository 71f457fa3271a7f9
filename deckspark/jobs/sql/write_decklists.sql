-- uses: csv_records
SELECT * EXCLUDE (file_name, line_no) FROM csv_records
