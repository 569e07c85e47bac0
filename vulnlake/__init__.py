"""vulnlake: container-vulnerability analytics as Spark DataFrame jobs.

The package turns scanner reports, SBOM documents, image layer listings and
registry version listings into DataFrames, keeps a warehouse of package runs,
scans, findings and severity reports, and answers fleet-wide questions about
them.  Every operator is a function from DataFrames to a DataFrame, so it can
be chained with ``DataFrame.transform`` and planned as a whole by Catalyst.

Layout:

* ``functions``  column expressions shared by many jobs (flavors, versions,
  paths, severities, UTC dates, JSON columns)
* ``sources``    readers that turn raw inputs (report JSON, SBOM JSON,
  listings, inspections, tar archives, JDBC) into typed DataFrames
* ``operators``  DataFrame-to-DataFrame transformations
* ``plans``      end-to-end jobs of ``(spark, folder)`` and the warehouse
* ``streaming``  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
