"""Column-level helpers shared by the operators (all built-in Spark expressions)."""

from wirescreen.functions.text import (
    blank,
    cut_at_next_field,
    field_after,
    jtrim,
    strip_whitespace,
)
