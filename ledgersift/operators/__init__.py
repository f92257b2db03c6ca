"""DataFrame-to-DataFrame transformations, independent of table storage.

Transactions are expected in the form returned by ``ledgersift.sources``, with NaN and infinities replaced by null;
pass other data through ``ledgersift.functions.money.nullify_non_finite`` first. Operators that join or iterate
trigger Spark jobs eagerly, because they choose a plan based on the measured size of intermediate results.
"""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
