"""linkrank: link analysis of wiki-style page dumps on Apache Spark.

The library reads dump lines, extracts page titles and wiki links, builds the
link graph, scores every node by damped rank propagation for a fixed number of
synchronous steps and writes the sorted ranking.  Every stage is a function
from DataFrames to DataFrames made of Spark built-ins, so Catalyst plans it and
the work is distributed over the cluster.

Subpackages:

* ``functions``  column expressions (title and link extraction, legacy codec)
* ``sources``    readers and writers (dump lines, stored state, ranking files)
* ``operators``  graph construction, rank steps, ordering, reports, sketches
* ``plans``      complete jobs over the dump and run tables
* ``streaming``  incremental jobs over arriving dump lines
"""

DEFAULT_DAMPING = 0.85
DEFAULT_ITERATIONS = 10
