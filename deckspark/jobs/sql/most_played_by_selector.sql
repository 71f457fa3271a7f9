-- uses: zone_leaders
SELECT selector, zone, place, card, total
FROM (
    VALUES ('All', 'all'), ('Main deck', 'main'), ('SB', 'sideboard'), ('sideboard', 'sideboard'),
           ('Companions', 'companion'), ('top', 'all')
) AS asked (selector, zone)
JOIN zone_leaders USING (zone)
