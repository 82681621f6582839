"""tablewise: Spark-native table exploration and bid-outcome modelling.

Everything runs as Spark DataFrame / SQL / pyspark.ml jobs:

* ``sources``    readers for raw feeds (CSV lines, JSON Lines, numeric text),
                 typed tables with quarantine, and generated point sets.
* ``functions``  column-expression builders (keyed randomness, array, map and
                 vector expressions, text parsing) that stay inside the JVM.
* ``operators``  table-level operators: profiling, sampling, distributed
                 prefix sums and ROC AUC, feature encoding, logistic models,
                 sparse linear algebra.
* ``plans``      named jobs ``(spark, data_dir) -> DataFrame`` over the
                 project's tables.
* ``streaming``  Structured Streaming ingestion and scoring jobs.
"""

__version__ = "0.1.0"
