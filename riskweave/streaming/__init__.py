"""Structured Streaming jobs.

Each job stores its checkpoint and tables in one output directory and resumes from it on restart. A ``.sql`` file next
to a job defines its expected final result in DuckDB SQL, and the tests compare the job's output against it.
"""
