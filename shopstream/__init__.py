"""Online-shop clickstream analytics on PySpark.

Subpackages: ``sources`` (topic and table I/O), ``functions`` (column
expressions for strict JSON, time and ratios), ``operators`` (DataFrame to
DataFrame transformations), ``plans`` (reports and jobs over a table folder),
``streaming`` (Structured Streaming jobs); ``backends`` holds the
language-model backends and the distributed completion operator.
"""
