-- uses: named_exposures
SELECT experiment_name, group_name, count(*) AS test_users, count(*) FILTER (converted) AS converts,
       round(converts * 100000 // test_users * 0.00001, 4)::DECIMAL(5,4) AS conversion_rate
FROM named_exposures GROUP BY 1, 2 ORDER BY 1, 2
