SELECT operon_name, list_sort(list(DISTINCT gene)) AS expected
FROM profile_metadata
WHERE operon_name IS NOT NULL AND gene IS NOT NULL
GROUP BY operon_name
