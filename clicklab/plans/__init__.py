"""End-to-end jobs over a root folder of raw tables.

Every public function here takes ``(spark, root, ...)`` where ``root`` holds one Parquet
table per raw table name, and returns a DataFrame. Jobs that persist their output
write under a fresh folder of the session's checkpoint directory unless given one.
"""
