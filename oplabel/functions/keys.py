"""Key helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_key(uri: Column | str = "request_uri", verb: Column | str = "verb") -> Column:
    """URI and verb glued with no separator, the key of the legacy coverage count.

    Distinct pairs can collide: ``/z`` + ``watchlist`` equals ``/zwatch`` + ``list``.
    """
    return F.concat(F.col(uri) if isinstance(uri, str) else uri, F.col(verb) if isinstance(verb, str) else verb)
