-- uses: violations
SELECT * FROM violations
