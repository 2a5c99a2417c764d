"""Jobs: each reads the input tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters whose defaults are
the production settings. Jobs that also deliver files take an ``out_dir``.
"""
