-- uses: changes
SELECT *, raw_json AS payload FROM changes
