SELECT slicer, value, count(*) AS customers
FROM dim_customer UNPIVOT (value FOR slicer IN (region, membership_status, income_band)) GROUP BY ALL
