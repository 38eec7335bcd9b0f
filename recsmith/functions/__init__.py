"""Column expressions shared by the operators; all run inside the JVM."""

from recsmith.functions.columns import (
    complete_rating,
    cosine,
    dot,
    epoch_text,
    is_zero_vector,
    java_string_hash,
    l2_norm,
    pct_half_even,
)
