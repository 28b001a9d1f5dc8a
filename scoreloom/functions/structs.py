"""Helper for building struct columns from keyword arguments."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, named_struct


def make_struct(**fields: Column | str) -> Column:
    """Build a struct from the given fields, in order. Strings are treated as column names."""
    struct_args = (arg for name, value in fields.items() for arg in (lit(name), value))
    return named_struct(*struct_args)
