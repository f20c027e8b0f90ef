"""payledger: monthly payroll workbooks to a clean relational history on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``),
column expressions (``functions``), table sources and sinks (``sources``),
whole-load plans (``plans``) and streaming jobs (``streaming``).
"""

__version__ = "0.1.0"
