-- uses: named_exposures, dim_date
WITH arms AS (
    SELECT experiment_name, group_name, count(DISTINCT user_id) AS users FROM named_exposures GROUP BY ALL
)
SELECT experiment_name, group_name, full_date, count(DISTINCT user_id) AS dated_users,
       count(*) FILTER (converted) AS conversions, conversions / dated_users AS conversion_rate,
       (sum(conversions) OVER (PARTITION BY experiment_name, group_name ORDER BY full_date))::BIGINT
           AS cumulative_conversions,
       cumulative_conversions / users AS cumulative_rate
FROM named_exposures JOIN dim_date USING (date_key) JOIN arms USING (experiment_name, group_name)
GROUP BY experiment_name, group_name, full_date, users
