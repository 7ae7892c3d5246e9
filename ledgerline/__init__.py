"""ledgerline: commodity price analytics and resume matching as Spark jobs.

The package is a library of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``), end-to-end
batch jobs (``plans``) and Structured Streaming jobs (``streaming``).  Every
job reads its input tables from a folder passed in by the caller.
"""

__version__ = "0.1.0"
