-- Every incident row with its id's row count; NULL and shared ids are rejected.
WITH counted AS (
    SELECT
        incident_id,
        order_id,
        CASE WHEN incident_id IS NOT NULL THEN count(*) OVER (PARTITION BY incident_id) END AS occurrences
    FROM incidents
)
SELECT
    incident_id,
    order_id,
    occurrences,
    CASE WHEN incident_id IS NULL THEN 'missing_incident_id'
         WHEN occurrences >= 2 THEN 'duplicate_incident_id' END AS quarantine_reason
FROM counted
