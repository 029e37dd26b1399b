-- uses: messages
SELECT msg_offset, reject_reason FROM messages
