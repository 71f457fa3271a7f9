-- uses: card_report
SELECT selector, zone, place, card, total
FROM (
    VALUES ('All', 'all'), ('Main deck', 'main'), ('SB', 'sideboard'), ('Companions', 'companion'),
           ('top', 'all')
) AS asked (selector, zone)
JOIN card_report USING (zone)
