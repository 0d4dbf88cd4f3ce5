-- uses: annual_salaries, posting_skills
WITH paid AS (
  SELECT job_id, role_family, annual_pay FROM annual_salaries JOIN postings USING (job_id)
)
SELECT
  role_family,
  skill,
  count(*) AS postings,
  median(annual_pay) AS median_pay,
  role_median_pay,
  median_pay / nullif(role_median_pay, 0) AS pay_ratio
FROM paid
JOIN posting_skills USING (job_id)
JOIN (SELECT role_family, median(annual_pay) AS role_median_pay FROM paid GROUP BY ALL)
  USING (role_family)
GROUP BY role_family, skill, role_median_pay
