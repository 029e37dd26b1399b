-- uses: details
WITH edits AS (
    SELECT * FROM details
    WHERE change_type = 'edit'
        AND old_revision IS NOT NULL AND new_revision IS NOT NULL AND old_len IS NOT NULL AND new_len IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY wiki, new_revision ORDER BY timestamp_event, source_event_id) = 1
)
SELECT
    a.wiki, b.new_revision AS reverting_revision, a.new_revision AS reverted_revision, a.title,
    b.epoch_second - a.epoch_second AS seconds_to_revert, b.bot IS TRUE AS by_bot
FROM edits AS a JOIN edits AS b ON b.wiki = a.wiki AND b.old_revision = a.new_revision
WHERE a.old_len <> a.new_len AND b.new_len = a.old_len
