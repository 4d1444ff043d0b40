"""Supply-chain analytics on Spark.

Builds monthly sales/inventory marts, supplier scorecards and distribution
flow marts from a retail star schema, summarises them with demand-supply
diagnostics and risk KPIs, and validates them with key, grain, stock-balance
and reconciliation checks.  Every operator is a ``DataFrame -> DataFrame``
function that triggers no Spark action; only the writers and the quality
verdict do.

Sub-packages:

* ``sources``   -- table loading, delimited-text import/export, column contracts
* ``functions`` -- column expressions (flags, text numbers, ratios, bands)
* ``operators`` -- reusable relational building blocks (calendar lookup,
  bounded broadcast, null-safe alignment, distribution statistics)
* ``plans``     -- the marts, diagnostics, KPIs, quality suite and refresh jobs
* ``streaming`` -- the lane mart and SLA share maintained from a stream
"""

__version__ = "0.1.0"
