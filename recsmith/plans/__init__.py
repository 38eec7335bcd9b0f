"""Named jobs ``job(spark, folder) -> DataFrame`` over the input tables of a folder."""
