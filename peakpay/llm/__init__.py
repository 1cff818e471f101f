"""Text preprocessing for language model training data.

Documents have ``doc_id`` and ``text``, plus ``lang`` and ``source`` for some jobs. Pages have ``page_id``, ``url``
and ``html``. Jobs read only the columns they specify, so extra columns never collide with their output. Filter
jobs preserve all input columns unchanged. Every job accepts an empty DataFrame.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
