"""Ready-made jobs. Each takes a session and the folder of the input tables and returns a DataFrame.

A job that saves something takes a ``folder``. Pass the same one again to resume or update; without one
the job starts afresh under the cluster's shared folder. The ``*_sql`` modules state the same results in
DuckDB SQL, as an independent check.
"""
