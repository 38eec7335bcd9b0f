"""recsmith: recommendation, demand regression and rating-data profiling on Spark.

The package is organised by layer:

* ``sources``   readers and writers (Parquet tables, delimited text, rating lines, reports, models)
* ``functions`` column expressions (completeness, half-even percentages, epoch text, string hash, vectors)
* ``operators`` DataFrame -> DataFrame building blocks (cleaning, profiling, dictionaries, top-k, ALS, ...)
* ``plans``     named jobs of the form ``job(spark, folder) -> DataFrame`` that read the input tables
* ``streaming`` Structured Streaming versions of the ingest and running-count jobs
"""

__version__ = "0.1.0"
