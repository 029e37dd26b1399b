-- uses: details
SELECT
    wiki, timestamp_event, source_event_id, title,
    (old_size >= 500 AND new_size < old_size / 10) IS TRUE AS blanking,
    (len(regexp_extract_all(comment, '\p{Lu}')) >= 5 AND NOT regexp_matches(comment, '\p{Ll}')) IS TRUE AS shouting,
    list_bool_or(
        [contains(comment, repeat(letter, 6)) FOR letter IN list_distinct(regexp_extract_all(comment, '\p{L}'))]
    ) IS TRUE AS repetition
FROM details
WHERE change_type = 'edit' AND human AND (blanking OR shouting OR repetition)
