-- clean movements: expected rows, computed over the raw movements.
WITH raw AS (
    SELECT * FROM movements WHERE period IS NOT NULL AND period <> '' AND movement_type IS NOT NULL
),
typed AS (
    SELECT region, state, city, sector, subclass,
           TRY_CAST(replace(replace(salary, '.', ''), ',', '.') AS DECIMAL(19,4)) AS salary,
           education, movement_type,
           CASE WHEN regexp_full_match(substr(period, 1, 4), '[0-9]+') THEN TRY_CAST(substr(period, 1, 4) AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(right(period, 2), '[0-9]+') THEN TRY_CAST(right(period, 2) AS INTEGER) END AS month,
           declared_period
    FROM raw
),
clean AS (
    SELECT region, state, city, sector, subclass, salary, education, movement_type, year, month,
           CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS period_date,
           CASE movement_type WHEN 1 THEN 'hire' WHEN 2 THEN 'separation' ELSE 'other' END AS movement_kind,
           CASE WHEN education IS NULL THEN 'unknown'
                WHEN contains(education, 'Analfabeto') OR contains(education, 'Fundamental Incompleto') THEN 'below_primary'
                WHEN contains(education, 'Fundamental Completo') THEN 'primary'
                WHEN contains(education, 'Médio') THEN 'secondary'
                WHEN contains(education, 'Superior Incompleto') THEN 'some_tertiary'
                WHEN contains(education, 'Superior Completo') THEN 'tertiary'
                WHEN contains(education, 'Mestrado') OR contains(education, 'Doutorado') THEN 'postgraduate'
                ELSE 'unknown' END AS education_group,
           CASE WHEN salary IS NULL OR salary <= 0 THEN 'unknown' WHEN salary <= 1412 THEN 'up_to_1'
                WHEN salary <= 2824 THEN '1_to_2' WHEN salary <= 5648 THEN '2_to_4' WHEN salary <= 14120 THEN '4_to_10'
                ELSE 'above_10' END AS salary_band,
           declared_period
    FROM typed
)
SELECT region, state, city, sector, subclass, salary, education, movement_type, year, month, period_date, movement_kind, education_group, salary_band FROM clean
