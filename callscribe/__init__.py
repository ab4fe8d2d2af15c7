"""callscribe: turn collections of call recordings into queryable conversation tables on Spark.

The package is a library of ``Column -> Column`` and ``DataFrame -> DataFrame`` functions.
It creates no session and does nothing at import time.
"""

__version__ = "0.1.0"
