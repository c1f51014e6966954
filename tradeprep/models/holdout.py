"""Deterministic train/test split of collections."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_train_test_split() -> Column:
    """Return 'test' for contract addresses ending in 0 to 3 (about 25%), otherwise 'train'."""
    is_test = F.substring("collection", -1, 1).isin("0", "1", "2", "3")
    return F.when(is_test, "test").otherwise("train")
