-- uses: count_free_floating
SELECT * FROM count_free_floating
