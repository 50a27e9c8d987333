-- uses: dim_date
UNPIVOT (
    SELECT (SELECT count(*) FROM dim_customer) AS dim_customer, (SELECT count(*) FROM dim_product) AS dim_product,
        (SELECT count(*) FROM dim_date) AS dim_date, (SELECT count(*) FROM dim_channel) AS dim_channel,
        (SELECT count(*) FROM dim_experiment) AS dim_experiment, (SELECT count(*) FROM fact_sales) AS fact_sales,
        (SELECT count(*) FROM fact_churn) AS fact_churn, (SELECT count(*) FROM fact_ab_test) AS fact_ab_test
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
