-- uses: monthly_channel_revenue, churn_by_membership, top_products, ab_conversion
SELECT report, report_rows, coalesce(facts, 0)::BIGINT AS facts_covered
FROM (
    SELECT 'monthly_channel_revenue', count(*), sum(sales_count) FROM monthly_channel_revenue
    UNION ALL SELECT 'churn_by_membership', count(*), sum(customer_count) FROM churn_by_membership
    UNION ALL SELECT 'top_products', count(*), sum(sales_count) FROM top_products
    UNION ALL SELECT 'ab_conversion', count(*), sum(test_users) FROM ab_conversion
) sizes(report, report_rows, facts)
