-- The exposures that a load appends, without their own ids. New experiments have a null id here.
-- uses: valid_exposures
SELECT user_id, experiment_id, experiment_name, group_name, converted,
       strftime(conversion_date, '%Y%m%d')::INT AS date_key, revenue
FROM valid_exposures SEMI JOIN dim_customer ON user_id = customer_id LEFT JOIN dim_experiment USING (experiment_name)
