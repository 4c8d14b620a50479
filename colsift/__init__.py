"""colsift: choose the input columns of a logistic model on Spark.

The library works on a large table of dated observations (one row per loan
and observation date).  It filters a segment, attaches partner features, cuts
train, test and backtest periods, fits and scores logistic regressions for
many column subsets in shared passes over the data, and runs a reproducible
add-one / drop-one search whose full trace comes back as a DataFrame.

Modules:
  sources    reading the panel, configuration tables and partner extracts;
             staging snapshots; publishing versioned JSON results
  functions  column expressions (finiteness, lenient number and date parsing)
  operators  DataFrame-in, DataFrame-out building blocks: projection, segment
             filters, period split, complete-row filter, skew-aware joins,
             batched logistic fitting, metrics and the stepwise search
  plans      end-to-end jobs over a data folder (one function per job)
  streaming  Structured Streaming jobs over the panel
"""

__version__ = "0.1.0"
