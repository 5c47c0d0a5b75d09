-- uses: sources/sales
SELECT * EXCLUDE (source) FROM sales
