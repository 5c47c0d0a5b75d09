-- uses: incremental/members
SELECT dimension, natural_key, if(in_sources, appended_id, NULL) AS old_id,
       rank() OVER (PARTITION BY dimension ORDER BY natural_key) AS new_id
FROM members
