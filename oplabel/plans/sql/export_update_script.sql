-- One UPDATE per label and chunk of at most 1000 keys, keys in key order, every value quoted.
with keys as (select distinct op_id, request_uri, verb from audit_events where op_id is not null),
numbered as (select *, row_number() over (partition by op_id order by request_uri, verb) as position from keys),
chunks as (select *, ((position - 1) // 1000)::int as chunk from numbered)
select op_id, chunk, count(*)::int as n_keys,
  'update audit_events set op_id = ' || (case when contains(op_id, '\') or contains(op_id, chr(10)) or contains(op_id, chr(13)) then 'E''' || replace(replace(replace(replace(op_id, '''', ''''''), '\', '\\'), chr(10), '\n'), chr(13), '\r') || '''' else '''' || replace(op_id, '''', '''''') || '''' end) || ' where ('
  || string_agg('(request_uri = ' || (case when contains(request_uri, '\') or contains(request_uri, chr(10)) or contains(request_uri, chr(13)) then 'E''' || replace(replace(replace(replace(request_uri, '''', ''''''), '\', '\\'), chr(10), '\n'), chr(13), '\r') || '''' else '''' || replace(request_uri, '''', '''''') || '''' end) || ' and verb = ' || (case when contains(verb, '\') or contains(verb, chr(10)) or contains(verb, chr(13)) then 'E''' || replace(replace(replace(replace(verb, '''', ''''''), '\', '\\'), chr(10), '\n'), chr(13), '\r') || '''' else '''' || replace(verb, '''', '''''') || '''' end) || ')', ' or ' order by position)
  || ');' as statement
from chunks group by op_id, chunk
