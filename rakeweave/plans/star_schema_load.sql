-- Current religion cells with ids that follow the month a label first came in.
WITH rows AS (SELECT *, strftime(extracted_at, '%Y-%m') AS month FROM religion_sex_counts),
labels AS (
    SELECT 'area' AS dim, area_code AS label, month FROM rows UNION ALL
    SELECT 'religion', religion, month FROM rows UNION ALL
    SELECT 'denomination', coalesce(denomination, 'Unknown or not applicable'), month FROM rows UNION ALL
    SELECT 'sex', sex, month FROM rows),
ids AS (SELECT dim, label, (row_number() OVER (PARTITION BY dim ORDER BY min(month), label = 'Unknown or not applicable', label))::INT AS id
        FROM labels GROUP BY dim, label),
cur AS (SELECT area_code, religion, denomination, sex, arg_max(persons, extracted_at) AS persons, max(extracted_at) AS extracted_at
        FROM religion_sex_counts GROUP BY area_code, religion, denomination, sex)
SELECT a.id AS area_code_id, r.id AS religion_id, d.id AS denomination_id, s.id AS sex_id, persons, extracted_at
FROM cur
JOIN ids a ON a.dim = 'area' AND a.label = area_code
JOIN ids r ON r.dim = 'religion' AND r.label = religion
JOIN ids d ON d.dim = 'denomination' AND d.label = coalesce(denomination, 'Unknown or not applicable')
JOIN ids s ON s.dim = 'sex' AND s.label = cur.sex
