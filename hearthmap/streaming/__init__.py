"""The streaming jobs, which keep tables up to date as files land.

Each takes a session, the folder of input tables, an ``output_dir`` for its tables and its checkpoint,
and a ``Pace``. By default it catches up on what has landed, stops and returns the current result.
Run again with the same ``output_dir``, it goes on where it left off. Log rows can be days late, and
they all count, so no job drops rows by a watermark.
"""
