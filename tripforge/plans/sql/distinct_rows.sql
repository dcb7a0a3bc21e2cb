-- Distinct route pairs of the silver trips.
WITH silver AS ({silver_rows})
SELECT DISTINCT PULocationID, DOLocationID FROM silver
