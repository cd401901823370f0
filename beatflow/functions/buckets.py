"""Reproducible hash buckets for splits and folds.

A row's bucket is the first 8 hexadecimal digits of the lower-case MD5 of
``salt + ':' + key`` read as an unsigned integer, modulo ``modulus``. It depends
only on the key, never on row order or partitioning, so every engine and every
re-run puts a row on the same side. Different salts give independent splits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salts of the three reproducible splits: the 90/10 train/test hold-out, the
# 80/20 fit/validation split of the training rows, and the k-fold assignment.
SPLIT_SALT = "split"
VALID_SALT = "valid"
FOLD_SALT = "fold"


def hash_bucket(key: Column, salt: str, modulus: int) -> Column:
    """``int(md5(salt + ':' + key)[:8], 16) % modulus`` as an int column."""
    digest = F.md5(F.concat(F.lit(salt + ":"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % modulus).cast("int")
