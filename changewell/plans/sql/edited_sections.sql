SELECT
    wiki, trim(split_part(comment[3:], '*/', 1), ' ') AS section_name,
    count(*) AS edits, count(DISTINCT title) AS pages
FROM changes_raw
WHERE change_type = 'edit' AND starts_with(comment, '/*') AND contains(comment[3:], '*/') AND section_name <> ''
GROUP BY ALL
