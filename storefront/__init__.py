"""storefront: Spark jobs for an online store's click, purchase and catalogue data.

The package turns raw landing tables (a page-view click log, a purchase log, a
catalogue export and its change feed) into typed, cleaned and enriched
relations, reports sales and traffic KPIs, measures data quality, trains a
matrix-factorisation recommender and keeps results current with Structured
Streaming.  Every step is a function over DataFrames so that Catalyst plans it
and the work spreads over the cluster.

Sub-packages:

* ``storefront.functions`` - column expressions (time parsing, money, hashing)
* ``storefront.sources``   - readers and writers for landing tables and files,
  synthetic data
* ``storefront.operators`` - typing, cleaning, enrichment, aggregates, top-k,
  catalogue merge, data quality, approximate statistics, recommender
* ``storefront.plans``     - whole jobs that read tables by path and return
  results
* ``storefront.streaming`` - incremental versions of the enrichment and KPIs
"""

__version__ = "0.1.0"
