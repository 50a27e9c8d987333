-- uses: dated_sales
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score,
    concat(r_score, f_score, m_score) AS segment
FROM (
    SELECT customer_id, min(DATE '2025-01-01' - full_date)::INT AS recency_days, count(*) AS frequency,
           sum(revenue)::DECIMAL(22,2) AS monetary
    FROM dated_sales WHERE year < 2025 GROUP BY customer_id
)
