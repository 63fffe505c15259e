"""Prepare text for language-model training: filter, deduplicate, tokenise, pack and store.

A *corpus* is a DataFrame with an integer `doc_id` and a string `text`. Each row is a separate
document, even if its id is null or duplicated. Additional columns may have any name. When an
operator passes them through, any that conflicts with an output column is renamed `input_<name>`.

Nothing else in tidygrid imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
