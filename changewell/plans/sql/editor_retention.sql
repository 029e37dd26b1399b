-- uses: changes
WITH activity AS (
    SELECT editor, utc_date, min(utc_date) OVER (PARTITION BY editor) AS cohort_date
    FROM changes
    WHERE human AND editor IS NOT NULL
), cohorts AS (
    SELECT cohort_date, count(DISTINCT editor) AS cohort_size FROM activity GROUP BY ALL
)
SELECT
    cohort_date, (utc_date - cohort_date)::INTEGER AS days_later, count(DISTINCT editor) AS active_editors,
    cohort_size, active_editors / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, days_later, cohort_size
