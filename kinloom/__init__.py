"""kinloom: record linkage and type-2 history for multi-tenant contact and lead data on Spark.

The library links customer contacts to sales leads within each business by email, name and
phone-number suffix without comparing every pair, flags each contact's earliest matching lead,
keeps the result as a type-2 slowly changing table and publishes a refresh only when its
data-quality audits pass.

Layout:

* ``functions``  column expressions: text and number cleaning, row keys, suffix keys
* ``operators``  reusable DataFrame operators: keyed linking, first-by ranking, SCD2 merge,
                 audits, connected components, sketches
* ``sources``    table I/O: declared-schema scans, JDBC reads, catalog tables, staged publishing
* ``plans``      the contact/lead domain composed from the operators
* ``streaming``  Structured Streaming variants of linking and first-invoice tracking
* ``jobs``       runnable entry points over a folder of source tables
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are sent with their code, so that executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
