"""claimlens: drug-claims and regional public-health analytics on Spark.

Reports are functions of ``(spark, source)`` returning lazy DataFrames,
where ``source`` is a folder of Parquet tables or a ``Tables`` value:

    from claimlens import Tables, REPORTS
    top = REPORTS["top_provider"](spark, "/data/claims")

Layers: ``sources`` (schemas, table loading), ``functions`` (column
expressions), ``operators`` (domain-free analytic operators), ``plans``
(the reports), ``streaming`` (incremental jobs).
"""

from claimlens.plans.catalogue import REFERENCE_SQL, REPORTS
from claimlens.sources.tables import Tables

__all__ = ["REFERENCE_SQL", "REPORTS", "Tables"]
