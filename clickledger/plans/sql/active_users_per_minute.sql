-- uses: events, minutes
SELECT * FROM minutes
