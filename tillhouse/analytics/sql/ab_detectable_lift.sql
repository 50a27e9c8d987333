-- uses: named_exposures
SELECT experiment_name,
       count(DISTINCT user_id) FILTER (in_control) AS control_users,
       count(DISTINCT user_id) FILTER (in_treatment) AS treatment_users,
       count(DISTINCT user_id) FILTER (in_control AND converted) / control_users AS baseline_rate,
       (1.96 + 0.8416) * sqrt(nullif(baseline_rate * (1 - baseline_rate), 0) * (1 / control_users + 1 / treatment_users))
           AS detectable_lift,
       detectable_lift / baseline_rate AS detectable_relative_lift
FROM named_exposures GROUP BY experiment_name HAVING control_users > 0 AND treatment_users > 0
