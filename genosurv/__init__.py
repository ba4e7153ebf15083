"""Genomic surveillance analytics on Spark.

The library loads virus-sequence metadata dumps and sample registries,
derives surveillance columns (region, ISO week, lineage groups, mutation
tokens) and computes the tables behind surveillance reports: lineage
prevalence by region, lineage mix over time, mutation profiles and
timelines, dump-to-dump change audits and a harmonized sample registry.

Every operator is a lazy ``DataFrame -> DataFrame`` or ``Column -> Column``
function; ``genosurv.plans`` holds one ready-made job per report.
"""

__version__ = "0.1.0"
