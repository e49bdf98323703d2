"""Preparation of language-model training data: quality rules, deduplication,
decontamination, secret scans, sharding, archives, chat rendering and token
work over tables of documents, pages and conversations.

Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Executors may not have this package installed: its functions travel with
# each job by value instead of by module name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
