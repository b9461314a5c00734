-- uses: lake_free_floating
SELECT * FROM lake_free_floating
