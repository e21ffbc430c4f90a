"""caseflow: a PySpark toolkit that turns coded client-level case records into
analysis-ready bronze, silver and gold tables.

The package is a set of plain ``DataFrame -> DataFrame`` operators plus the jobs
that compose them:

* ``caseflow.sources``   -- reading landed CSV lines, ZIP bundles, contracts,
  codebooks and written layers; writing partitioned layers.
* ``caseflow.functions`` -- column expressions (strict integer field parsing,
  code decoding, row hashing) used inside operators.
* ``caseflow.operators`` -- cleaning, decoding, splitting, marts, profiles,
  quality gates and reports.
* ``caseflow.plans``     -- batch jobs that read the input tables and run the
  operators end to end (the bronze/silver/gold refresh among them).
* ``caseflow.streaming`` -- Structured Streaming intake jobs.
"""

from caseflow.schema import BRONZE_COLUMNS, STRATA_COLUMNS

__all__ = ["BRONZE_COLUMNS", "STRATA_COLUMNS"]
