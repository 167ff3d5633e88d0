-- Customer dimension with age segments.
SELECT user_id AS customer_id, name AS customer_name, email, age,
       CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 25 THEN 'Gen Z' WHEN age < 40 THEN 'Millennial'
            WHEN age < 55 THEN 'Gen X' ELSE 'Boomer' END AS age_segment,
       gender, marital_status, occupation, monthly_income, educational_qualifications AS education, family_size
FROM users
