-- uses: changes
WITH counts AS (
    SELECT
        wiki, count(*) AS n,
        row_number() OVER (PARTITION BY wiki ORDER BY n DESC) <= ceil(count(*) OVER (PARTITION BY wiki) / 10) AS in_top
    FROM changes
    WHERE human AND editor IS NOT NULL
    GROUP BY wiki, editor
), differences AS (
    SELECT wiki, sum(abs(a.n - b.n)) AS difference FROM counts AS a JOIN counts AS b USING (wiki) GROUP BY wiki
)
SELECT
    wiki, count(*) AS editors, sum(n)::BIGINT AS events,
    difference / (2 * editors * events) AS gini, sum(n) FILTER (in_top) / events AS top_tenth_share
FROM counts JOIN differences USING (wiki)
GROUP BY wiki, difference
