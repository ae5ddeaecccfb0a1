"""Jobs that load, validate and maintain a school's teachers, courses and enrolments.

Jobs that modify a table leave their input untouched and write to ``output_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``.
"""
