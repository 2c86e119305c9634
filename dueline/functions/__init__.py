"""Expression builders for text, numbers and dates. All of the expressions run in the JVM.

The builders take and return Spark SQL strings. They are applied to every column of every table, and
building the same expressions from ``Column`` objects would cost thousands of JVM calls per job.
"""
