"""Change-data-capture tables on Apache Spark.

Snapshot exports load into versioned bronze tables; landed change files merge
into them by key and operation, each merge writing its row-change feed; silver
tables defined by a model follow that feed. See ``tidemark.plans`` for the
jobs and ``tidemark.operators`` for the DataFrame operators they use.
"""

__version__ = "0.1.0"
