"""vaultline: a hub-link-satellite warehouse built from Spark DataFrame operators.

Layers:
  * ``functions`` - column expressions: canonical business keys, hash keys, hash diffs, text forms.
  * ``sources``   - explicit source schemas, staging extracts, watermarks and the table store.
  * ``operators`` - DataFrame -> DataFrame vault operators (hubs, links, satellites, PIT,
                    bridge, business metrics, dimensions, surrogate keys, facts, checks, log reports).
  * ``plans``     - the named jobs: each reads the source tables from a folder and composes operators.
  * ``streaming`` - Structured Streaming ingest of a change feed into hub and satellite.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
