"""rentbook: recurring-revenue, occupancy and sales-team metrics for a business
that leases units in sites on monthly contracts, written as Spark DataFrame jobs.

Layout:
  config      run parameters (as-of date, month range, labels, cut-over dates)
  sources     typed readers for the input tables and table writers
  functions   column expressions (predicates, dates, ratios, parsers)
  operators   reusable DataFrame operators (month spine, interval expansion,
              as-of replay, currency fallback, total rows)
  plans       the metric jobs themselves, one public function per query
  streaming   incremental variants of the batch jobs
"""

from rentbook.config import Config

__all__ = ["Config"]
