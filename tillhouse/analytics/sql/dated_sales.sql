-- The sales that have a real calendar day, with its attributes.
-- uses: dim_date
SELECT *, date_trunc('month', full_date)::DATE AS sale_month FROM fact_sales JOIN dim_date USING (date_key)
