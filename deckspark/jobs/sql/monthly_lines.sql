-- Every stored row with its tournament's format and its UTC month.
SELECT deck_lines.*, coalesce(game_format, 'unknown') AS game_format,
       CAST(date_trunc('month', make_timestamp(epoch_us(submitted_at))) AS DATE) AS month_start
FROM deck_lines LEFT JOIN tournaments USING (tournament_number)
