"""Complete jobs.

``ranking`` composes the operators from dump lines to a ranking; the ``*_jobs``
modules are the runnable jobs over a warehouse folder of Parquet tables, each
a function ``(spark, tables_dir, ...) -> DataFrame``.
"""

# The dump most jobs rank when no other is named.
DEFAULT_DUMP = "selwiki-20261201"
