-- Exact counts of the keys with a labelled and with an unlabelled row in the days up to each day of the log.
with days as (select distinct (request_ts at time zone 'UTC')::date as last_day from audit_events where request_ts is not null)
select last_day, n_days::int as n_days,
       count(distinct case when op_id is not null then (request_uri, verb) end)::double as found,
       count(distinct case when op_id is null then (request_uri, verb) end)::double as not_found
from days cross join (values (1), (7), (28)) s(n_days)
join audit_events on (request_ts at time zone 'UTC')::date between last_day - n_days + 1 and last_day
group by all
