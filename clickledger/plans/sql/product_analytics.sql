-- uses: events, products
SELECT * FROM products
