-- Member emails per year (primary and secondary) from the membership report of every year.
members AS (
    SELECT DISTINCT year, email FROM (
        SELECT year, primary_email AS email FROM parsed
        UNION ALL
        SELECT year, secondary_email AS email FROM parsed
    ) WHERE email IS NOT NULL AND email <> ''
)
