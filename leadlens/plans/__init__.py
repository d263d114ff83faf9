"""Named reports and whole jobs over a folder of input tables.

Every public function here takes ``(spark, base)``: a session and the folder
holding the input Parquet tables.  Functions return lazy DataFrames; whole
jobs also store their marts (see ``leadlens.sources.sinks``).
"""
