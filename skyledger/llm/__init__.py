"""Operators that turn a web crawl into training data for language models.

Documents are DataFrames with an integer `doc_id` and a string `text`. Operators that return their
input rows preserve any other columns, but overwrite those that share a name with an output column.
Nothing else in the library imports this package.
"""

from skyledger.session import pickle_module_by_value

pickle_module_by_value(__name__)
