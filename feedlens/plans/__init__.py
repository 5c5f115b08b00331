"""Jobs over a folder of feed tables: one function of ``(spark, root)`` per report."""
