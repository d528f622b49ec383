WITH -- cleaned facility lookup: values trimmed of spaces, '' and 'NA' as NULL
lookup AS (
  SELECT
    CASE WHEN trim(facility_name, ' ') IN ('', 'NA') THEN NULL ELSE trim(facility_name, ' ') END AS fn,
    CASE WHEN trim(CLIA, ' ') IN ('', 'NA') THEN NULL ELSE trim(CLIA, ' ') END AS clia,
    CASE WHEN trim(clean_facility_name, ' ') IN ('', 'NA') THEN NULL ELSE trim(clean_facility_name, ' ') END AS clean_facility_name
  FROM facility_list
),
known AS (SELECT DISTINCT m.*, l.clean_facility_name FROM (SELECT *, string_split(MSH_1_3, '^')[1] AS facility_name, string_split(MSH_1_3, '^')[2] AS CLIA FROM lab_messages) m JOIN lookup l ON m.facility_name IS NOT DISTINCT FROM l.fn AND m.CLIA IS NOT DISTINCT FROM l.clia WHERE l.clean_facility_name IS NOT NULL)
SELECT clean_facility_name, facility_name, CLIA, count(*) AS messages FROM known GROUP BY ALL
