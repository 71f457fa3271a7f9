-- uses: csv_zone_totals
SELECT zone, card, total FROM csv_zone_totals
