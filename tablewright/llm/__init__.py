"""Text corpus preprocessing for language model training.

Includes filtering (``quality``, ``urls``), deduplication and benchmark removal
(``near_duplicates``, ``decontamination``), privacy (``pii``), tokenization (``bpe``, ``chat``) and
output (``sharding``, ``token_files``, ``warc``). ``queries`` runs each on a data directory.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
