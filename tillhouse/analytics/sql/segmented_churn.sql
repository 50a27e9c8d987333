-- Every churn row once per customer attribute.
SELECT *, unnest(['region', 'membership_status', 'income_band']) AS attribute,
       unnest([region, membership_status, income_band]) AS segment
FROM fact_churn LEFT JOIN dim_customer USING (customer_id)
