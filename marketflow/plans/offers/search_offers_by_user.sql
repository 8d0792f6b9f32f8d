-- uses: offer_matches
SELECT * FROM offer_matches
