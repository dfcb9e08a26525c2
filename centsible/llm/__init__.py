"""Jobs that prepare text corpora for language-model training: deduplication, filtering, search, packing.

Nothing else in the library imports this package. Every operator takes
DataFrames, keeps its work on the executors and returns a DataFrame; tables it
has to write in between go to the shared folder named by ``spark.checkpoint.dir``.
"""
