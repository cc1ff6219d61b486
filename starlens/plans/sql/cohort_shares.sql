SELECT gender AS cohort, attribute, label, count(*) AS students,
    100 * count(*) / sum(count(*)) OVER pie AS percent,
    (round(1000 * count(*) / sum(count(*)) OVER pie) / 10)::DECIMAL(4, 1) AS percent_rounded
FROM ${cohort_extract} UNPIVOT (label FOR attribute IN (family_income, internet_access, teacher_quality))
WHERE gender = 'Female' OR attribute <> 'teacher_quality'
GROUP BY gender, attribute, label
WINDOW pie AS (PARTITION BY gender, attribute)
