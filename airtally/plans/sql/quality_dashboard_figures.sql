-- The numbers on the dashboard.
-- uses: top_programs, event_counts, enriched_plays
SELECT 'kpi' AS panel,
       unnest([1, 2, 3, 4, 5]) AS place,
       unnest(['total_events', 'valid_events', 'invalid_events', 'valid_minus_invalid', 'valid_percent']) AS label,
       unnest([total_events_processed, valid_events, invalid_events, valid_events - invalid_events,
               coalesce(100 * valid_events / nullif(total_events_processed, 0), 0)]) AS figure
FROM event_counts
UNION ALL
SELECT 'top_programs', top_rank, coalesce(program_id, 'UNKNOWN_PROGRAM'), total_viewing_minutes
FROM top_programs
UNION ALL
SELECT 'events_by_tenant', row_number() OVER (ORDER BY count(*) DESC, tenant)::INTEGER, tenant, count(*)
FROM enriched_plays WHERE tenant IS NOT NULL GROUP BY tenant
