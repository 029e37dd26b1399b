WITH spellings AS (
    SELECT wiki, lower(trim(wiki, ' ')) AS folded, count(*) AS events FROM changes_raw GROUP BY ALL
), usual AS (
    SELECT folded, first(wiki ORDER BY events DESC, wiki) AS usual_wiki, max(events) AS usual_events
    FROM spellings
    GROUP BY folded
)
SELECT wiki, events, usual_wiki, usual_events FROM spellings JOIN usual USING (folded) WHERE wiki <> usual_wiki
