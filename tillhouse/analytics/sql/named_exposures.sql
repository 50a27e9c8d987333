-- The exposures of known experiments.
SELECT *, group_name = 'control' AS in_control, group_name = 'treatment' AS in_treatment
FROM fact_ab_test JOIN dim_experiment USING (experiment_id)
