-- uses: named_exposures
SELECT experiment_name,
    sum(converted::INT) FILTER (in_control) / count(DISTINCT user_id) FILTER (in_control) AS control_rate,
    sum(converted::INT) FILTER (in_treatment) / count(DISTINCT user_id) FILTER (in_treatment) AS treatment_rate,
    sum(converted::INT) / count(DISTINCT user_id) AS total_rate
FROM named_exposures WHERE in_control OR in_treatment GROUP BY ROLLUP (experiment_name)
