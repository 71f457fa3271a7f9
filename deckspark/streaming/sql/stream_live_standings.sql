-- uses: tournament_standings
SELECT * EXCLUDE (opponent_points, place) FROM tournament_standings
