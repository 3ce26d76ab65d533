"""sedimento: land published data files and refine them into checked tables on Spark.

The package turns yearly municipal literacy workbooks (and the other files a
source manifest lists) into a deduplicated *silver* table with a data-quality
history.  Every step is a DataFrame transformation that runs on executors:

* ``sources``    read manifests, bronze listings, archives and XLSX workbooks,
                 and download sources on executors;
* ``functions``  column expressions shared by all steps (trimming, number
                 parsing, key cleaning, path helpers);
* ``operators``  DataFrame -> DataFrame steps: cleaning, profiling,
                 deduplication, data-quality counts, summaries;
* ``plans``      end-to-end jobs: publishing silver and DQ history, landing;
* ``streaming``  Structured Streaming versions of ingestion and archive expansion;
* ``jobs``       one function per named query, taking ``(spark, tables_dir)``.
"""

from sedimento.spec import LITERACY, TableSpec

__all__ = ["LITERACY", "TableSpec"]
