"""Jobs: preparation, audits and reports composed from the operators.

Each module offers DataFrame-level builders (input frames in, report out)
and thin ``(spark, data_dir)`` entry points that read the raw tables from a
data folder and build the same plan.
"""
