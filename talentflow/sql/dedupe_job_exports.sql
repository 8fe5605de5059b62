SELECT snapshot, source_file, company, job_name, link_url, apply_url, job_id, salaryRange, equityRange,
       minExperience, minSchoolYear, visa, jobType, location, is_remote, hiring_description, job_description,
       salary_min, salary_max, count(*)::BIGINT AS copies
FROM job_exports
GROUP BY ALL
