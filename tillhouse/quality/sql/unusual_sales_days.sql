-- uses: dated_sales
WITH days AS (
    SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date FROM dated_sales
), counted AS (
    SELECT full_date, count(sale_id) AS num_sales FROM days LEFT JOIN dated_sales USING (full_date) GROUP BY full_date
)
SELECT d.full_date, d.num_sales, median(n.num_sales) AS usual_sales,
       CASE WHEN d.num_sales = 0 THEN 'missing' WHEN d.num_sales < usual_sales THEN 'low' ELSE 'high' END AS finding
FROM counted d JOIN counted n ON isodow(n.full_date) = isodow(d.full_date) AND abs(n.full_date - d.full_date) <= 28
GROUP BY d.full_date, d.num_sales
HAVING abs(d.num_sales - usual_sales) > greatest(4 * sqrt(usual_sales + 1), usual_sales / 2)
