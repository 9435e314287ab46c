"""incomelens: a census-income classification workflow on Spark.

Raw survey tables go in; cleaned rows, profiles, category vocabularies,
feature vectors, fitted logistic-regression models, ROC AUC reports and
cross-validated parameter choices come out, all as Spark DataFrames.

Layout:
  sources/    table, CSV-export and model readers and writers
  functions/  column expressions (missing markers, labels, text canon)
  operators/  reusable DataFrame operators (cleaning, profiling, features,
              models, evaluation, tuning, dedup, sketches)
  plans/      the named jobs, each a function of (spark, tables_dir)
  streaming/  Structured Streaming jobs over arriving survey messages
"""

__version__ = "0.1.0"
