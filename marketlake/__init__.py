"""marketlake: a Spark-native lakehouse for marketplace order data.

Raw order, item, payment, review, customer, product, seller, postcode and
category-translation extracts are landed as bronze tables, cleaned into silver
tables and published as a dimensional gold model with marts and reports.
Every step is a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (pandas UDFs and
# mapInPandas bodies) are shipped by value, so executors need not have the
# package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
