-- One row per event after the re-sent files are merged in.
-- uses: staged_events, read_event_csv
WITH target AS (
    SELECT event_id, user_id, content_id, tenant, event_type, start_time, end_time, device_type
    FROM staged_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY load_date DESC, user_id DESC NULLS LAST, content_id DESC NULLS LAST, tenant DESC NULLS LAST,
                 event_type DESC NULLS LAST, start_time DESC NULLS LAST, end_time DESC NULLS LAST,
                 device_type DESC NULLS LAST) = 1),
delta AS (
    SELECT event_id, user_id, content_id, tenant, event_type, start_time, end_time, device_type
    FROM read_event_csv JOIN event_csv_lines USING (file_name, line_no) WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1)
SELECT *, if(event_id IN (SELECT event_id FROM target), 'replaced', 'inserted') AS outcome FROM delta
UNION ALL
SELECT *, 'kept' FROM target ANTI JOIN delta USING (event_id)
