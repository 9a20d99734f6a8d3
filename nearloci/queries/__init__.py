"""Predefined analyses of a genome collection. Each takes a SparkSession and the collection's folder.

They run the operators and jobs with the collection's standard settings. Jobs write to a new temporary folder under
``spark.checkpoint.dir`` that exists for the lifetime of the application; use :mod:`nearloci.plans` to keep the files.
"""
