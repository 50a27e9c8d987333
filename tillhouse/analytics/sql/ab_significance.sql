-- uses: named_exposures
WITH users AS (
    SELECT experiment_name, min(group_name) AS arm, bool_or(converted)::INT AS converted,
           coalesce(sum(revenue), 0) AS revenue
    FROM named_exposures WHERE in_control OR in_treatment
    GROUP BY experiment_name, user_id HAVING count(DISTINCT group_name) = 1
), arms AS (
    SELECT experiment_name, arm, count(*) AS n, sum(converted) AS k, avg(revenue) AS mean, var_samp(revenue) AS spread
    FROM users GROUP BY ALL
)
SELECT experiment_name, c.n AS control_users, t.n AS treatment_users, t.k / t.n - c.k / c.n AS rate_difference,
       rate_difference / nullif(sqrt((c.k + t.k) * (c.n + t.n - c.k - t.k) / (c.n + t.n) / c.n / t.n), 0) AS z_score,
       (abs(z_score) > 1.96) IS TRUE AS significant, t.mean - c.mean AS revenue_difference,
       revenue_difference / nullif(sqrt(c.spread / c.n + t.spread / t.n), 0) AS revenue_t
FROM arms c JOIN arms t USING (experiment_name) WHERE c.arm = 'control' AND t.arm = 'treatment'
