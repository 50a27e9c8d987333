WITH used AS (
    SELECT * FROM fact_churn JOIN dim_customer USING (customer_id)
), levelled AS (
    SELECT churn_flag, unnest(['region', 'membership_status', 'income_band', 'total_spend', 'engagement_score']) AS factor,
        unnest([region, membership_status, income_band,
            CASE WHEN total_spend < 100 THEN 'bin1' WHEN total_spend < 500 THEN 'bin2'
                 WHEN total_spend < 2000 THEN 'bin3' ELSE 'bin4' END,
            CASE WHEN engagement_score IS NULL THEN 'missing' WHEN engagement_score < 25 THEN 'bin1'
                 WHEN engagement_score < 50 THEN 'bin2' WHEN engagement_score < 75 THEN 'bin3' ELSE 'bin4' END]) AS level
    FROM used
), levels AS (
    SELECT factor, level, count(*) AS customers, sum(churn_flag::INT) AS gone,
           (SELECT count(*) FROM used) - count(*) AS rest,
           (SELECT sum(churn_flag::INT) FROM used) - sum(churn_flag::INT) AS rest_gone
    FROM levelled GROUP BY factor, level
)
SELECT factor, level, customers, gone / customers AS churn_rate, rest_gone / nullif(rest, 0) AS rest_rate,
       churn_rate / nullif(rest_rate, 0) AS rate_ratio,
       IF(rest_gone > 0, 1 + (SELECT count(*) FROM levels o WHERE o.rest_gone > 0
           AND o.gone * o.rest * l.customers * l.rest_gone > l.gone * l.rest * o.customers * o.rest_gone),
          NULL)::INT AS influence_rank
FROM levels l
