-- ORCID -> person name from status-200 responses whose body is JSON with both name parts;
-- keys whose responses give two or more distinct names are left out.
WITH named AS (
    SELECT key,
        json_extract_string(body, '$.person.name."given-names".value') || ' '
        || json_extract_string(body, '$.person.name."family-name".value') AS label
    FROM person_responses
    WHERE status = 200 AND json_valid(body)
)
SELECT key, min(label) AS label
FROM named
WHERE label IS NOT NULL
GROUP BY key
HAVING count(DISTINCT label) = 1
