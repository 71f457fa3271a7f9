-- uses: zone_leaders
SELECT card, total FROM zone_leaders WHERE zone = 'all'
