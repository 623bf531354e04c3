-- Churn rate per geography and gender as delivered.
WITH churn AS (
    SELECT DISTINCT ON (CustomerId) CustomerId AS customer_id, Geography AS geography, Gender AS gender,
        NumOfProducts AS num_of_products, Exited <> 0 AS exited,
        CASE WHEN Age < 30 THEN 'Young' WHEN Age <= 45 THEN 'Middle' WHEN Age <= 60 THEN 'Senior'
             ELSE 'Elder' END AS age_group
    FROM churn_records WHERE CustomerId IS NOT NULL
)
SELECT geography, gender, count(*) AS customers, count(*) FILTER (WHERE exited) AS exited,
       count(*) FILTER (WHERE exited) / count(*) AS churn_rate
FROM churn GROUP BY 1, 2
