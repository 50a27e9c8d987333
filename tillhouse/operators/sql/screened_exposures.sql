-- Every staged exposure with its typed values and whether it is valid.
SELECT *, coalesce(
    user_id <> '' AND experiment_name <> '' AND ab_group IN ('control', 'treatment')
    AND (coalesce(conversion_date, '') = '' OR year(converted_on) BETWEEN 2020 AND 2030)
    AND (coalesce(revenue, '') = '' OR amount IS NOT NULL), false) AS valid
FROM (
    SELECT *,
        TRY_CAST(regexp_extract(revenue, '^ *([+-]?\d+(\.\d{1,3})?)\d* *$', 1) AS DECIMAL(18,3)) AS raw_amount,
        TRY_CAST(round(raw_amount, 2) AS DECIMAL(12,2)) AS amount,
        IF(conversion_date LIKE '%0000-%', NULL,
           TRY_CAST(regexp_extract(conversion_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)) AS converted_on
    FROM stg_ab_test
)
