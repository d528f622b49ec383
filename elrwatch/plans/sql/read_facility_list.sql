WITH -- cleaned facility lookup: values trimmed of spaces, '' and 'NA' as NULL
lookup AS (
  SELECT
    CASE WHEN trim(facility_name, ' ') IN ('', 'NA') THEN NULL ELSE trim(facility_name, ' ') END AS fn,
    CASE WHEN trim(CLIA, ' ') IN ('', 'NA') THEN NULL ELSE trim(CLIA, ' ') END AS clia,
    CASE WHEN trim(clean_facility_name, ' ') IN ('', 'NA') THEN NULL ELSE trim(clean_facility_name, ' ') END AS clean_facility_name
  FROM facility_list
)
SELECT fn AS facility_name, clia AS CLIA, clean_facility_name FROM lookup
