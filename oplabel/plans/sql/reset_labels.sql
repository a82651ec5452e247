-- Every label set to NULL.
select e.audit_id, e.testrun_id, null::varchar as op_id, e.stage, e.level, e.verb, e.request_uri, e.user_agent, e.test_name, e.requestkind, e.requestapiversion, e.requestmeta, e.requestspec, e.requeststatus, e.responsekind, e.responseapiversion, e.responsemeta, e.responsespec, e.responsestatus, e.request_ts, e.stage_ts from audit_events e
