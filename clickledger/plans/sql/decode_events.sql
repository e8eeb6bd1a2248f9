-- uses: decoded
SELECT * FROM decoded
