"""skylog: load nested launch feeds into append-only tables and analyse them with Spark.

Subpackages:

- ``functions``: column expressions (strict UTC time parsing, JSON leaf flattening).
- ``operators``: reusable DataFrame operators (payload slot joins, top-k, global ranks).
- ``plans``: the analyses over the stored launch, payload and pad tables.
- ``sources``: feed responses, table loading, bootstrap loads, SQL over named tables and
  parallel HTTP fetching.
- ``streaming``: incremental ingest of polled launches and KPI snapshots.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
