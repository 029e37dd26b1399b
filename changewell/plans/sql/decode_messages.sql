-- uses: topic_payloads as payloads, parsed
SELECT msg_offset, payload, doc IS NOT NULL AS is_json FROM parsed
