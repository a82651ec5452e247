"""Verb to method: which catalog method an audit-log verb selects.

The map is exact and case-sensitive.  Any verb not listed (``GET``, ``put``,
``post``, ``head``, ``connect``, verbs with white space, ...) selects no method,
so its events can never be labelled by a pattern.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Catalog method -> the audit-log verbs that select it.
VERB_METHODS: Mapping[str, tuple[str, ...]] = {
    "get": ("get", "list", "proxy"),
    "patch": ("patch",),
    "put": ("update",),
    "post": ("create",),
    "delete": ("delete", "deletecollection"),
    "watch": ("watch", "watchlist"),
}


def verb_to_method(verb: Column | str, verb_methods: Mapping[str, tuple[str, ...]] = VERB_METHODS) -> Column:
    """The catalog method selected by ``verb``, or NULL when the verb selects none."""
    verb = F.col(verb) if isinstance(verb, str) else verb
    out = None
    for method, verbs in verb_methods.items():
        cond = verb.isin(*verbs)
        out = F.when(cond, F.lit(method)) if out is None else out.when(cond, F.lit(method))
    return out.otherwise(F.lit(None).cast("string"))
