"""sentiloom: product-review ingest and sentiment labelling on Apache Spark.

The package turns product fetch requests into stored per-product review files and
labels each review text GOOD, NOMAL or BAD, entirely with DataFrames, Spark SQL
expressions and Structured Streaming.  Modules:

* ``sources``    -- table readers, review CSV store, request queue folder.
* ``functions``  -- column expressions: text normalisation, tokens, JSON pages, ids.
* ``operators``  -- DataFrame -> DataFrame building blocks (pages, requests,
                    reviews, lexicon, sentiment, remote calls, similarity, model).
* ``plans``      -- end-to-end batch jobs and reports over the stored tables.
* ``streaming``  -- Structured Streaming jobs over the request queue and the store.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's Python functions (UDF bodies, mapInPandas callbacks) to the
# executors by value, so workers need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
