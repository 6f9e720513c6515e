"""Column expressions built only from Spark's native functions.

Every helper here takes and returns ``Column`` objects, so they compose into
projections that stay inside whole-stage code generation (or, for the
higher-order functions on child lists, inside the JVM), with no Python UDFs.
"""

import functools

from pyspark import SparkContext


def per_session(fn):
    """Memoise a builder of column expressions for the active Spark context.

    Expressions are plain descriptions that can be reused by any DataFrame
    with the referenced columns; building big ones (child-list lambdas,
    merge projections) costs many calls into the JVM, so every batch of a
    stream reuses the ones built for the first.  Entries are keyed by the
    application id, plain arguments by value and others by identity.
    """
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        plain = (str, int, type(None), tuple)
        sc = SparkContext._active_spark_context
        key = (sc.applicationId if sc else None, *(a if isinstance(a, plain) else id(a) for a in args))
        if key not in cache:
            cache[key] = args, fn(*args)  # an id stays taken as long as its object is held
        return cache[key][1]

    return wrapper
