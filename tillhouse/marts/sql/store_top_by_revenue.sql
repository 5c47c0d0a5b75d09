-- uses: marts/store_avg_check
SELECT (rank() OVER (ORDER BY revenue DESC, store_name))::INTEGER AS rank_in_section,
       *
FROM store_avg_check
QUALIFY rank_in_section <= 5
