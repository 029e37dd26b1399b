-- uses: messages
SELECT * FROM messages WHERE reject_reason IS NULL
