"""Document column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    md5,
    regexp_extract_all,
    size,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_RANK = 2**63 - 1


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def text_digest(text: Column) -> Column:
    """Return a 16-byte digest of the text; 8 bytes would collide across billions of documents."""
    return unhex(md5(text))


def document_rank() -> Column:
    """Return the earliest-first sort key of a document. Never null, so it is a safe join key."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_RANK))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is reused or used in a loop.

    A named column is not enough: the optimiser may inline it into the lambda of ``transform``
    or ``filter``, which then re-evaluates it for each element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def drop_first(array: Column, n: int) -> Column:
    """Return the array without its first ``n`` elements."""
    return F.slice(array, n + 1, size(array))


def pair_hashes(array: Column, distance: int = 1) -> Column:
    """Hash each element together with the one ``distance`` positions later, where one exists."""

    def hash_pairs(values: Column) -> Column:
        left = F.slice(values, 1, greatest(size(values) - distance, lit(0)))
        return zip_with(left, drop_first(values, distance), lambda a, b: xxhash64(a, b))

    return bind(array, hash_pairs)
