SELECT snapshot, ordinal, id, slug,
       CASE WHEN slug IS NULL OR slug = '' THEN 'no_slug'
            WHEN ordinal > min(ordinal) OVER (PARTITION BY snapshot, slug) THEN 'repeat'
            WHEN name IS NULL THEN 'no_name'
            ELSE 'valid' END AS reason
FROM directory
