-- Latest landed version of every order: greatest modifiedOn instant, then latest landing.
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY CAST(modifiedOn AS TIMESTAMPTZ) DESC NULLS LAST, fetchedAt DESC NULLS LAST
        ) AS rn
        FROM shop_orders
    ) WHERE rn = 1
)
