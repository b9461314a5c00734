-- uses: fact_availability
SELECT * FROM fact_availability WHERE nearest_hour::DATE = DATE '2024-12-30'
