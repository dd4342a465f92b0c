"""Operators that turn raw documents into training data for language models.

Operators read the ``doc_id`` and ``text`` columns, plus ``lang`` or ``source`` where documented.
Each docstring describes the handling of nulls, empty texts, duplicate rows and column name
collisions. Empty input always gives an empty result with the usual schema, and text is never
truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
