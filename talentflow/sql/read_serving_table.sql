SELECT coalesce(CAST(snapshot AS VARCHAR), '') AS snapshot, coalesce(source_file, '') AS source_file,
       coalesce(company, '') AS company, coalesce(job_name, '') AS job_name, coalesce(link_url, '') AS link_url,
       coalesce(apply_url, '') AS apply_url, coalesce(job_id, '') AS job_id, coalesce(salaryRange, '') AS salaryRange,
       coalesce(equityRange, '') AS equityRange, coalesce(minExperience, '') AS minExperience,
       coalesce(minSchoolYear, '') AS minSchoolYear, coalesce(visa, '') AS visa, coalesce(jobType, '') AS jobType,
       coalesce(location, '') AS location, coalesce(CAST(is_remote AS VARCHAR), '') AS is_remote,
       coalesce(hiring_description, '') AS hiring_description, coalesce(job_description, '') AS job_description,
       coalesce(salary_min, '') AS salary_min, coalesce(salary_max, '') AS salary_max
FROM job_exports
WHERE snapshot = (SELECT max(snapshot) FROM job_exports)
