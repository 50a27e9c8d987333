-- uses: named_exposures
WITH users AS (
    SELECT experiment_name, count(*) AS exposures, bool_or(in_control) AS c, bool_or(in_treatment) AS t
    FROM named_exposures WHERE in_control OR in_treatment GROUP BY experiment_name, user_id
)
SELECT e.experiment_name, count(exposures) AS test_users, count(*) FILTER (exposures > 1) AS repeated_users,
       count(*) FILTER (NOT t) AS control_only, count(*) FILTER (NOT c) AS treatment_only,
       count(*) FILTER (c AND t) AS both_arms,
       (SELECT count(*) FROM named_exposures x
        WHERE x.experiment_name = e.experiment_name AND NOT (in_control OR in_treatment)) AS other_arm_rows,
       (control_only - treatment_only) ** 2 / nullif(control_only + treatment_only, 0) AS chi_square,
       (chi_square > 10.828) IS TRUE AS uneven_split
FROM (SELECT DISTINCT experiment_name FROM dim_experiment) e LEFT JOIN users USING (experiment_name)
GROUP BY e.experiment_name
