"""Revenue-cycle analytics on Spark.

Loads eligibility, claim-header, claim-line and remittance feeds, keeps their
version history and latest state, tracks member coverage as a type 2 slowly
changing dimension, builds an enriched claim-line table and a claim-line fact,
and reports KPIs, analyses and data-quality checks over them.  Every operator
is a function over DataFrames, so Catalyst plans each job as a whole.
"""

__all__ = ["schemas"]
