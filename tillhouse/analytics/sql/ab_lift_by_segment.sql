-- uses: named_exposures
SELECT experiment_name, attribute, segment,
       count(DISTINCT user_id) FILTER (in_control) AS control_users,
       count(DISTINCT user_id) FILTER (in_treatment) AS treatment_users,
       sum(converted::INT) FILTER (in_control) / control_users AS control_rate,
       sum(converted::INT) FILTER (in_treatment) / treatment_users AS treatment_rate,
       treatment_rate - control_rate AS lift
FROM named_exposures
JOIN (FROM dim_customer UNPIVOT (segment FOR attribute IN (region, membership_status, income_band)))
    ON user_id = customer_id
WHERE in_control OR in_treatment GROUP BY 1, 2, 3
