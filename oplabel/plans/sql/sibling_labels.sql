-- The smallest label of each key with a labelled row.
with sib as (select request_uri, verb, min(op_id) as op_id, count(distinct op_id)::bigint as n_labels
  from audit_events where op_id is not null group by request_uri, verb)
select request_uri, verb, op_id, n_labels from sib
