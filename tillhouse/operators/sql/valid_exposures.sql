-- uses: screened_exposures
SELECT user_id, experiment_name, ab_group AS group_name, converted IS NOT DISTINCT FROM '1' AS converted,
       converted_on AS conversion_date, coalesce(amount, 0)::DECIMAL(12,2) AS revenue, loaded_at
FROM screened_exposures WHERE valid
