"""Structured Streaming jobs that incrementally update output tables as input files arrive.

By default, a job processes all available input, stops, and returns its table. Restarting it with
the same ``output_dir`` resumes from its checkpoint. If ``every`` is set to a trigger interval such
as ``"1 minute"``, the job keeps running and polls for new files. Each micro-batch reads about
``batch_bytes`` of input. Any Parquet reader can read the tables while a job is running.

Late data is never dropped, so there are no watermarks and state grows with the number of keys.
On a cluster, state is stored on disk unless the session is configured otherwise.
"""
