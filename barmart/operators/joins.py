"""Salted lookup join for skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.runtime import get_shuffle_partitions


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str | list[str], salt_by: Column | str
) -> DataFrame:
    """Left-join a lookup table with one row per key, using salting to handle key skew in `df`.

    The salt is a hash of `salt_by`, such as a row id. Each lookup row is replicated only for the salts that occur
    with its key, so rare keys add no overhead. `df` is read twice; materialize it if it is expensive to compute.
    """
    key = [key] if isinstance(key, str) else key
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    )
    salted_lookup = salted.select(*key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [*key, "salt"], "left").drop("salt")
