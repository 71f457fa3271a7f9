-- uses: match_results_load
SELECT * FROM match_results_load
