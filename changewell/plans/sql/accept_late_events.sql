-- uses: merged_report
SELECT * FROM merged_report
