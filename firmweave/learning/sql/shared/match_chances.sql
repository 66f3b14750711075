-- The "outcomes", each with its pair's match probability g under the "weights" of every iteration.
SELECT iteration, review_id, field, agrees, as_match / (as_match + as_other) AS g
FROM (
    SELECT *, share * product(CASE agrees WHEN true THEN m WHEN false THEN 1 - m ELSE 1 END) OVER pair AS as_match,
           (1 - share) * product(CASE agrees WHEN true THEN u WHEN false THEN 1 - u ELSE 1 END) OVER pair AS as_other
    FROM outcomes JOIN weights USING (field)
    WINDOW pair AS (PARTITION BY iteration, review_id)
)
