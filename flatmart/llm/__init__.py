"""Operators that turn a text corpus into training data. Nothing else in flatmart imports them.

Operators that add columns preserve all input rows and columns, but overwrite any input column with
the same name as an output column. Null text is treated as an empty string.
"""

from flatmart.operators.tasks import ship_module_to_executors

ship_module_to_executors(__name__)
