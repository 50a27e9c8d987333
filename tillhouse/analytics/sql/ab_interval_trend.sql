-- uses: ab_trend, named_exposures, dim_date
WITH days AS (
    SELECT experiment_name, group_name, full_date, count(*) AS exposures,
           sum(count(*)) OVER (PARTITION BY experiment_name, group_name) AS arm_exposures
    FROM named_exposures LEFT JOIN dim_date USING (date_key) GROUP BY 1, 2, 3
)
SELECT experiment_name, group_name, full_date, exposures, conversion_rate,
       1.96 * sqrt(IF(conversion_rate > 1, NULL, conversion_rate * (1 - conversion_rate) / exposures)) AS ci_margin,
       conversion_rate - ci_margin AS ci_lower, conversion_rate + ci_margin AS ci_upper, cumulative_rate,
       1.96 * sqrt(IF(cumulative_rate > 1, NULL, cumulative_rate * (1 - cumulative_rate) / arm_exposures))
           AS cumulative_margin,
       cumulative_rate - cumulative_margin AS cumulative_lower, cumulative_rate + cumulative_margin AS cumulative_upper
FROM ab_trend JOIN days USING (experiment_name, group_name, full_date)
