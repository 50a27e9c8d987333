-- uses: named_exposures
WITH users AS (
    SELECT experiment_name, user_id, bool_or(in_treatment) AS treated, count(*) OVER (PARTITION BY experiment_name) AS size
    FROM named_exposures GROUP BY experiment_name, user_id
)
SELECT a.experiment_name AS experiment_a, b.experiment_name AS experiment_b, count(*) AS shared_users,
       count(*) FILTER (a.treated AND b.treated) AS treated_in_both, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM users a JOIN users b ON a.user_id = b.user_id AND a.experiment_name < b.experiment_name
GROUP BY a.experiment_name, b.experiment_name, a.size, b.size
