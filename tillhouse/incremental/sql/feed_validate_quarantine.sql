-- uses: sources/message_faults
SELECT message_id, deliveries,
       if(count(fault) = 0, 'loaded', 'quarantined') AS status,
       count(fault)::INTEGER AS fault_count,
       arg_min(column_name, position) AS first_column,
       arg_min(fault, position) AS first_fault
FROM (SELECT message_id, count(*) AS deliveries FROM shop_feed GROUP BY ALL)
LEFT JOIN message_faults USING (message_id)
GROUP BY message_id, deliveries
