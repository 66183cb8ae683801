-- Month by month, the close gives the same movements as the whole-year run.
SELECT * FROM monthly_movements
