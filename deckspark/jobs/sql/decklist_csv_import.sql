-- uses: csv_records
SELECT * EXCLUDE (line_no) FROM csv_records
