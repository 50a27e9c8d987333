-- uses: named_exposures
SELECT experiment_name, group_name, count(*) AS participants, count(*) FILTER (converted) AS conversions,
       round(conversions * 100000 // participants * 0.001, 2)::DECIMAL(5,2) AS conversion_rate_pct,
       sum(revenue)::DECIMAL(22,2) AS total_revenue
FROM named_exposures GROUP BY 1, 2 ORDER BY 1, 2
