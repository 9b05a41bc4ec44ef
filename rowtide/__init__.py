"""rowtide: change-data-capture logs to analytics tables on Apache Spark.

Layers: ``sources`` read and decode logs, ``functions`` are column
expressions over row images, ``operators`` are DataFrame-to-DataFrame steps,
``plans`` assemble reporting tables, ``streaming`` keeps results current from
a stream, and ``jobs`` wires them to stored tables.
"""
