-- Each raw option-type label, its normalised form and row count.
SELECT option_type AS raw,
       CASE WHEN upper(option_type) IN ('C', 'CALL') THEN 'C' WHEN upper(option_type) IN ('P', 'PUT') THEN 'P' ELSE option_type END AS option_type,
       count(*) AS n
FROM option_quotes GROUP BY option_type
