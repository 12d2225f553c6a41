"""quarry: event, location, basket and rating analytics as Spark DataFrame jobs.

The package is organised by layer:

* ``quarry.sources``   explicit table schemas, readers and writers
* ``quarry.functions`` column expressions (date text, coordinate text, message codecs)
* ``quarry.operators`` DataFrame operators: reports, baskets, clustering, recommendation
* ``quarry.streaming`` topic publishing, decoding, count batches and the batch store
* ``quarry.plans``     the named jobs, each a function ``(spark, root) -> DataFrame``

Every operator takes and returns DataFrames and uses the caller's session.
"""

__version__ = "0.1.0"
