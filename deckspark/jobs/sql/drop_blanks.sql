-- uses: read_standings_sheet
SELECT * FROM read_standings_sheet WHERE player <> '' AND points <> ''
