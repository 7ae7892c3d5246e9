"""End-to-end batch jobs.

Each job takes the SparkSession and the folder holding the input tables, reads
what it needs with explicit schemas, runs the operators and, where the job
stores results, writes them under a folder it is given (by default a fresh
folder under the session's shared work root) and returns them read back.
"""
