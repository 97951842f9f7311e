WITH dated AS (
    SELECT user_id, event, date_trunc('week', event_date)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (${stored_events})
    WHERE event_datetime NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_users,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event = 'purchase') AS buyers,
       active_users / cohort_users AS retention
FROM dated JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_users
