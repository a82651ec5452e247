-- Unlabelled rows get the smallest label of their key.
with sib as (select request_uri, verb, min(op_id) as op_id, count(distinct op_id)::bigint as n_labels
  from audit_events where op_id is not null group by request_uri, verb)
select e.audit_id, e.testrun_id, coalesce(e.op_id, s.op_id) as op_id, e.stage, e.level, e.verb, e.request_uri, e.user_agent, e.test_name, e.requestkind, e.requestapiversion, e.requestmeta, e.requestspec, e.requeststatus, e.responsekind, e.responseapiversion, e.responsemeta, e.responsespec, e.responsestatus, e.request_ts, e.stage_ts from audit_events e left join sib s using (request_uri, verb)
