-- (method, pattern) pairs held by several catalog rows.
select method, regexp, list_sort(list(id)) as ids, count(distinct id)::bigint as n_ids
from api_operations group by method, regexp having count(*) > 1
