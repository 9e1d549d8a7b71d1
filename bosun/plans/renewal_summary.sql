-- Members per year (distinct non-null emails with a membership order), returning and renewing counts.
WITH ${latest_orders},
members AS (
    SELECT DISTINCT year(CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP)) AS year,
           customerEmail AS email
    FROM latest
    WHERE customerEmail IS NOT NULL
      AND coalesce(list_bool_or(list_transform(lineItems, lambda li: coalesce(
            ends_with(li.productName, 'Family Membership') OR ends_with(li.productName, 'Partner Membership')
            OR ends_with(li.productName, 'Individual Membership') OR ends_with(li.productName, 'Emeritus Membership')
            OR ends_with(li.productName, 'Junior Membership'), FALSE))), FALSE)
)
SELECT m.year, count(*) AS members,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM members p WHERE p.email = m.email AND p.year = m.year - 1)) AS returning_members,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM members n WHERE n.email = m.email AND n.year = m.year + 1)) AS renewed_next_year
FROM members m GROUP BY m.year
