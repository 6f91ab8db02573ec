"""Ready-made jobs over the archive tables, each a function of (spark, data_dir).

Every job reads the tables under ``data_dir`` and returns a DataFrame;
nothing is collected. Jobs that must persist results write them under the
session's shared checkpoint directory and return the written table.
"""
