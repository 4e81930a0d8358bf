"""The jobs: operators composed for particular datasets.

A job is a function of a session and a data folder that returns its main result. Jobs that also write tables take
an ``output_dir``. Beside each group of jobs, ``sql`` states their results once more for DuckDB, where SQL can.
"""
