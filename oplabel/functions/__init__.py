"""Column-level building blocks shared by the operators."""

from oplabel.functions.verbs import VERB_METHODS, verb_to_method
from oplabel.functions.patterns import (
    java_pattern,
    literal_prefix,
    pattern_bytes,
    uri_matches,
)
from oplabel.functions.keys import concat_key
from oplabel.functions.sqltext import sql_literal
from oplabel.functions.copytext import copy_escape

__all__ = [
    "VERB_METHODS", "verb_to_method", "java_pattern", "literal_prefix", "pattern_bytes",
    "uri_matches", "concat_key", "sql_literal", "copy_escape",
]
