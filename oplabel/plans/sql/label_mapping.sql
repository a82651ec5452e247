-- Distinct (label, key) pairs of labelled rows.
select op_id, request_uri, verb, count(*)::bigint as n_rows from audit_events where op_id is not null group by all
