"""Operators that turn a raw text corpus into training data for language models.

Most take a DataFrame of documents with the columns `doc_id` and `text`. Nothing else in the library imports them.
"""

from pyspark import cloudpickle

import tillhouse

# Pickle this package's functions by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(tillhouse)
