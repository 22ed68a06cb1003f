"""Null-check predicates."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull


def all_not_null(*columns: Column | str) -> Column:
    """Return true if no column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(operator.and_, map(isnotnull, columns))
