WITH members AS (
    SELECT subscriber_id, date_trunc('month', first_day)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', first_day)) AS cohort_size
    FROM each_buyer
)
SELECT cohort_month, date_diff('month', cohort_month, purchased_at)::INTEGER AS months_since,
       count(DISTINCT subscriber_id) AS active_buyers, cohort_size,
       count(DISTINCT subscriber_id) / cohort_size AS retention
FROM each_order JOIN members USING (subscriber_id)
WHERE purchased_at IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
