-- uses: fetch_verdicts
SELECT * FROM fetch_verdicts WHERE reason IS NOT NULL
