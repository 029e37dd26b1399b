-- uses: messages
SELECT msg_offset, msg_partition, reject_reason, hex(msg_value) AS value_hex
FROM messages
WHERE reject_reason IS NOT NULL
