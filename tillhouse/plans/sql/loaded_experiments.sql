-- The experiment dimension after a load. New ids are free, so they are null here.
-- uses: valid_exposures
SELECT experiment_name, experiment_id, description, experiment_id IS NULL AS is_new, count(user_id) AS staged_rows
FROM dim_experiment FULL JOIN valid_exposures USING (experiment_name) GROUP BY ALL
