"""Model training jobs.

Jobs with an evaluation metric log it and write it to the ``metrics`` table in ``output_dir``.
"""
