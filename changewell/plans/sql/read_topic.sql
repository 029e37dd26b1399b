SELECT msg_offset, msg_partition, received_at, hex(msg_value) AS value_hex FROM topic_messages
