-- uses: sources/sales
SELECT rank() OVER (ORDER BY supplier_name) AS supplier_id, supplier_name,
       min(COLUMNS('^supplier_(contact|email|phone|address|city|country)$'))
FROM sales
GROUP BY supplier_name
