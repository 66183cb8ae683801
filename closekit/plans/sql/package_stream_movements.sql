-- Over the whole stream, the same movements as the whole-year run.
SELECT * FROM monthly_movements
