-- uses: decoded, products
SELECT * FROM products
