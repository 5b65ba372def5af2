"""Order-insensitive, comparable rows of a result."""

import math


def normalize(value):
    """Comparable form of a result value: floats rounded, NaN as None, sequences as tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(df):
    cols = df.columns
    return sorted((tuple(normalize(r[c]) for c in cols) for r in df.collect()), key=repr)
