WITH g AS (
  SELECT event_offset, event_key,
    min(event_offset) OVER (PARTITION BY event_key, event_value) AS first_offset
  FROM wire_events
)
SELECT event_offset, first_offset, event_key FROM g WHERE event_offset > first_offset
