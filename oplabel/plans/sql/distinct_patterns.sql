-- Distinct catalog patterns with their row counts and sorted distinct methods.
select regexp, count(*)::bigint as n_operations, list_sort(list(distinct method)) as methods
from api_operations group by regexp
