-- The movements output read back equals the movements.
SELECT * FROM monthly_movements
