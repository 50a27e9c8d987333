-- uses: named_exposures
SELECT experiment_name, group_name, count(DISTINCT ab_test_id) AS exposures,
       sum(converted::INT) / count(DISTINCT user_id) AS conversion_rate,
       1.96 * sqrt(IF(conversion_rate > 1, NULL, conversion_rate * (1 - conversion_rate) / exposures)) AS ci_margin,
       conversion_rate - ci_margin AS ci_lower, conversion_rate + ci_margin AS ci_upper
FROM named_exposures GROUP BY 1, 2
