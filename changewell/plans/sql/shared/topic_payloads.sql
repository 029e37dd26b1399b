SELECT *, try(decode(msg_value)) AS payload FROM topic_messages
