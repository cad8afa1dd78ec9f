"""panelmill: a Spark-native engine for entity x period policy panels.

It turns wide monthly policy-action sheets and coded long-format indicator
feeds into one area x tool x quarter panel, profiles its gaps, and fits
logit, negative-binomial and least-squares reaction functions, returning
every table and result as a Spark DataFrame.

Subpackages:
    functions  column expressions (period labels, numeric parsing, ...)
    sources    table readers, manifests, workbooks, CSV sinks, workspace
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs taking (spark, data_dir)
    streaming  Structured Streaming and incremental maintenance jobs
"""

__version__ = "0.1.0"
