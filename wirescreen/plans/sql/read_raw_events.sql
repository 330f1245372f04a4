SELECT event_offset, topic, topic_partition, event_key, event_value, received_at FROM wire_events
