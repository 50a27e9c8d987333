-- uses: named_exposures
SELECT experiment_name,
    sum(converted::INT) FILTER (in_control) / count(DISTINCT user_id) FILTER (in_control) AS control_rate,
    sum(converted::INT) FILTER (in_treatment) / count(DISTINCT user_id) FILTER (in_treatment) AS treatment_rate,
    treatment_rate - control_rate AS lift, lift / nullif(control_rate, 0) AS relative_lift
FROM named_exposures GROUP BY experiment_name
