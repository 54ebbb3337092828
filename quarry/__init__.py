"""quarry: trip, listing, sign-up stream and regression jobs written as Spark DataFrame plans.

Sub-packages:

* ``sources``   — scans and sinks (CSV, Parquet, JSON pages, tables, JDBC, paged web APIs).
* ``functions`` — reusable ``Column`` expressions (labels, hashes, date parsing, buckets).
* ``operators`` — reusable ``DataFrame`` operators (joins, overlays, top-k, contract validation, exact median).
* ``plans``     — the jobs and reports built from them: trips, listings and the body-mass regression.
* ``streaming`` — the sign-up topic: consume, decode, land once, publish.
"""

__version__ = "0.1.0"
