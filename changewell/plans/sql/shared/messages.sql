-- uses: topic_payloads as payloads, validated
SELECT * FROM validated
