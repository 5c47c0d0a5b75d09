-- uses: plans/report_rows
SELECT table_name, report_section, count(*) AS row_count,
       sum(revenue)::DECIMAL(18, 2) AS revenue, max(rank_in_section) AS max_rank
FROM report_rows
GROUP BY ALL
