"""Named queries over a data folder, each a function of ``(spark, data_dir)`` that returns a DataFrame.

A plan only wires inputs and outputs to the library's operators and jobs. It never modifies the data folder:
all writes go to a new folder under ``spark.checkpoint.dir``.
"""
