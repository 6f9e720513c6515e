"""changefold: fold partial, out-of-order JSON change messages into a
partitioned table holding one current row per entity, with Spark.

Sub-packages:

- ``functions``: column expressions (cleaning, times, child maps, lineage).
- ``operators``: DataFrame operators (parse, validate, derive, collapse,
  merge, reports).
- ``sources``: topic, archive and table readers and writers.
- ``plans``: batch jobs that chain the operators and publish tables.
- ``streaming``: Structured Streaming jobs over the same batch plan.
"""

from changefold.profile import PROFILE

__all__ = ["PROFILE"]
